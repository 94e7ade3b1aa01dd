"""Best-fit packing of documents into training sequences of bounded length.

The number of documents of each length is all that a plan needs: at most ``capacity`` numbers, whatever the
size of the table. The plan uses linear grouping. Large lengths, sorted, are split into groups of equal count and
rounded up to their group's largest. With so few sizes, the fullest combinations are found exactly and used as often
as the counts allow. Real lengths then take the place of the rounded ones, and small documents go where they fit
best. The plan stays in runs: "from sequence s on, n sequences hold a document of this length at this offset".
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType
from pyspark.sql.window import Window

from txnscope.llm.tokens import ID_BYTES, cut_tokens
from txnscope.sources.sinks import checkpointed

#: Documents that are numbered together; more frequent lengths are dealt into groups of about this size.
NUMBERING_GROUP = 500


@dataclass
class PackingPlan:
    """Runs of placed documents, and runs of sequences by the room they have left."""

    capacity: int
    sequences: int = 0
    #: length, first document of that length, documents, first sequence, offset
    placed: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    room: defaultdict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    rooms: list[int] = field(default_factory=list)

    def leave(self, room: int, first: int, count: int) -> None:
        if room and count:
            if not self.room[room]:
                bisect.insort(self.rooms, room)
            self.room[room].append((first, count))

    def open(self, count: int) -> int:
        """The first of ``count`` new sequences."""
        self.sequences += count
        return self.sequences - count

    def best_fit(self, length: int, first: int, count: int) -> None:
        """Place ``count`` documents of one length, each where the least room is left over."""
        while count:
            at = bisect.bisect_left(self.rooms, length)
            if at == len(self.rooms):
                new = -(-count // (self.capacity // length))
                self.leave(self.capacity, self.open(new), new)
                continue
            room = self.rooms[at]
            sequence, free = self.room[room].pop()
            if not self.room[room]:
                del self.rooms[at]
            n = min(free, count)
            self.placed.append((length, first, n, sequence, self.capacity - room))
            self.leave(room - length, sequence, n)
            self.leave(room, sequence + n, free - n)
            first, count = first + n, count - n


def fullest_combination(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size to take, the first one included, to fill ``capacity`` best; sizes fall."""
    reach = [1 << sizes[0]]  # bit x: x tokens can be filled exactly
    for size, n in zip(sizes, [left[0] - 1, *left[1:]], strict=True):
        now = reach[-1]
        for _ in range(min(n, capacity // size)):
            now |= now << size
        reach.append(now & ((2 << capacity) - 1))
    filled, taken = reach[-1].bit_length() - 1, [0] * len(sizes)
    for k in range(len(sizes) - 1, -1, -1):
        while not reach[k] >> filled & 1:
            filled -= sizes[k]
            taken[k] += 1
    taken[0] += 1
    return taken


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Pack ``counts[length]`` documents of each length, none above ``capacity``, into few sequences.

    How coarse the groups are and which lengths count as small decide what the plan leaves empty. A plan takes a
    fraction of a second, so several are made and the one with fewest sequences is returned.
    """
    settings = [(groups, share) for share in (4, 2) for groups in (16, 64)]
    return min((group_and_pack(counts, capacity, *setting) for setting in settings), key=lambda plan: plan.sequences)


def group_and_pack(counts: dict[int, int], capacity: int, groups: int, small_share: int) -> PackingPlan:
    """One plan: ``groups`` groups of large lengths; those up to ``capacity / small_share`` are small."""
    plan = PackingPlan(capacity)
    large = sorted((length for length in counts if length > capacity // small_share), reverse=True)
    per_group = max(1, -(-sum(counts[length] for length in large) // groups))
    # Runs (length, first document, count) by group of equal cardinality, largest length first.
    grouped: list[list[tuple[int, int, int]]] = []
    open_ = 0
    for length in large:
        done = 0
        if len(large) <= groups:
            open_ = 0  # so few lengths need no rounding: each is a group
        while done < counts[length]:
            if not open_:
                grouped.append([])
                open_ = per_group if len(large) > groups else counts[length]
            n = min(open_, counts[length] - done)
            grouped[-1].append((length, done, n))
            done, open_ = done + n, open_ - n
    queues = [list(reversed(g)) for g in grouped]
    sizes, left = [g[0][0] for g in grouped], [sum(n for *_, n in g) for g in grouped]
    while any(left):
        live = [k for k, n in enumerate(left) if n]
        taken = fullest_combination([sizes[k] for k in live], [left[k] for k in live], capacity)
        times = min(left[k] // n for k, n in zip(live, taken, strict=True) if n)
        slots = []
        for k, n in zip(live, taken, strict=True):
            for _ in range(n):
                slots.append(_take(queues[k], times))
                left[k] -= times
        _substitute(plan, slots, times)
    for length in sorted((length for length in counts if length <= capacity // small_share), reverse=True):
        plan.best_fit(length, 0, counts[length])
    return plan


def _take(queue: list[tuple[int, int, int]], count: int) -> list[tuple[int, int, int]]:
    """Remove the next ``count`` documents from the end of a queue of runs."""
    out = []
    while count:
        length, first, n = queue.pop()
        if n > count:
            queue.append((length, first + count, n - count))
            n = count
        out.append((length, first, n))
        count -= n
    return out[::-1]


def _substitute(plan: PackingPlan, slots: list[list[tuple[int, int, int]]], times: int) -> None:
    """Open ``times`` sequences with one document from every slot, at their real lengths."""
    sequence = plan.open(times)
    while times:
        n = min(slot[-1][2] for slot in slots)
        offset = 0
        for slot in slots:
            length, first, count = slot.pop()
            plan.placed.append((length, first, n, sequence, offset))
            if count > n:
                slot.append((length, first + n, count - n))
            offset += length
        plan.leave(plan.capacity - offset, sequence, n)
        sequence, times = sequence + n, times - n


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str], length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose lengths lie in 1 to ``capacity``.

    ``order`` names columns that tell rows of the same length apart; rows equal in all of them may swap places.
    Every sequence is filled from 0 without gaps. An empty table gives an empty result.
    """
    pieces = checkpointed(pieces)
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    plan = plan_packing(counts, capacity)
    # Rows of one length are numbered in groups, so that a frequent length keeps many tasks busy.
    groups = F.ceil(F.get(F.lit([counts.get(k, 0) for k in range(capacity + 1)]), F.col(length_col)) / NUMBERING_GROUP)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), groups))
    before = Window.partitionBy(length_col).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(length_col, "_group").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    place = F.row_number().over(Window.partitionBy(length_col, "_group").orderBy(*order)) - 1
    numbered = dealt.withColumn("_place", place).join(starts, [length_col, "_group"])

    runs = np.array(sorted(plan.placed), dtype="int64").reshape(-1, 5)
    by_length = {length: runs[runs[:, 0] == length] for length in counts}

    @F.pandas_udf("sequence_id long, offset long")
    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for lengths, numbers in batches:
            out = np.empty((len(lengths), 2), dtype="int64")
            values = numbers.to_numpy()
            for length, rows in lengths.groupby(lengths).indices.items():
                mine = by_length[length]
                run = mine[np.searchsorted(mine[:, 1], values[rows], side="right") - 1]
                out[rows, 0] = run[:, 3] + values[rows] - run[:, 1]
                out[rows, 1] = run[:, 4]
            yield pd.DataFrame(out, columns=["sequence_id", "offset"])

    found = numbered.withColumn("_found", find(F.col(length_col), F.col("_before") + F.col("_place")))
    return found.select(*pieces.columns, "_found.sequence_id", "_found.offset")


def tokenize_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of every document: the id, ``piece``, ``start``, ``length`` and ``token_ids`` as bytes.

    A document is its ids and ``end_id``. Only longer ones than ``capacity`` are cut. Null and empty texts give
    one piece with ``end_id`` alone; repeated rows are repeated; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([texts.schema["id"], StructField("piece", IntegerType()), StructField("token_ids", BinaryType())])
    cut = texts.mapInArrow(lambda batches: cut_tokens(batches, tokenizer_path, end_id, capacity), schema)
    return cut.select(F.col("id").alias(id_col), "piece", (F.col("piece").cast("long") * capacity).alias("start"), (F.octet_length("token_ids") / ID_BYTES).cast("long").alias("length"), "token_ids")


def sequence_tokens(packed: DataFrame) -> DataFrame:
    """Join packed pieces, with their ``token_ids``, into one row per sequence: ``sequence_id`` and ``token_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["token_ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("token_ids"))
