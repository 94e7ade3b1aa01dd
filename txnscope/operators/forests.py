"""Random forests on binned rows, for classes or numbers.

Each tree sees every row as often as a bootstrap sample would draw it; that number follows from a hash of the row's key,
so it does not depend on how rows are dealt. Of a small table every task gets a copy, and grows some of the trees. In a large
one, all tasks sum their own rows by node, feature and bin while a node has too many rows for one task, and only the sums are
shuffled. The rows of a smaller node go to one task, which grows all that is below it.
"""

from __future__ import annotations

import json
import pickle
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark import __version__ as spark_version
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.boosting import Splits
from txnscope.operators.ensembles import ForestModel, load_ensemble
from txnscope.sources.sinks import checkpointed, new_output_path

TASK_ROWS = 1_000_000
#: So many rows are summed at once; what belongs to them stays in a processor's cache.
ROWS_AT_ONCE = 1 << 15
#: Nodes whose sums are held at once.
NODES_AT_ONCE = 4096
#: How often a bootstrap sample draws a row, by the first 16 bits of a hash.
DRAWS = np.searchsorted(np.cumsum([np.exp(-1) / float(np.prod(range(1, k + 1))) for k in range(9)]), np.arange(1 << 16) / (1 << 16), "right").astype("u1")


@dataclass(frozen=True)
class Planting:
    """How a forest grows. ``weights`` are those of the classes 0, 1, ...; without them the label is a number.

    Each split tries ``tried`` features, never the ``barred`` ones (given by position).
    """

    trees: int
    depth: int
    tried: int
    seed: int
    bins: int
    weights: tuple[float, ...] = ()
    barred: tuple[int, ...] = ()

    def score(self, sums: np.ndarray) -> np.ndarray:
        """What a node with these sums adds to the quality of a tree: less Gini impurity, or less variance."""
        if not self.weights:
            return sums[..., 1] ** 2 / np.maximum(sums[..., 0], 1)
        weighted = sums * np.array(self.weights)
        return (weighted**2).sum(axis=-1) / np.maximum(weighted.sum(axis=-1), 1e-300)

    def can_split(self, sums: np.ndarray, path: np.ndarray) -> np.ndarray:
        mixed = (sums > 0).sum(axis=-1) > 1 if self.weights else sums[:, 0] > 1
        return mixed & (path < 1 << self.depth)


@dataclass
class Branches(Splits):
    """A tree, whole or in part, with the sums of its nodes: rows of each class, or rows and total of a number.

    ``path`` is 1 for the root of the whole tree, and 2p and 2p + 1 for the children of p.
    """

    gain: np.ndarray
    sums: np.ndarray
    path: np.ndarray

    @classmethod
    def leaves(cls, sums: np.ndarray, path: np.ndarray) -> Branches:
        none = lambda: np.full(len(path), -1, dtype="i4")
        return cls(none(), none(), none(), np.zeros(len(path)), sums, path)

    def joined(self, other: Branches) -> Branches:
        return Branches(*[np.concatenate((getattr(self, f.name), getattr(other, f.name))) for f in fields(self)])

    def split(self, nodes: np.ndarray, feature: np.ndarray, last_bin: np.ndarray, gain: np.ndarray, left: np.ndarray) -> tuple[Branches, np.ndarray]:
        """The tree with ``nodes`` split where they have a feature, and the numbers of the new nodes."""
        found = feature >= 0
        at, first = nodes[found], len(self.feature) + 2 * np.arange(found.sum(), dtype="i4")
        self.feature[at], self.last_bin[at], self.gain[at], self.left[at] = feature[found], last_bin[found], gain[found], first
        sums = np.stack((left[found], self.sums[at] - left[found]), axis=1).reshape(-1, left.shape[1])
        path = (2 * self.path[at][:, None] + np.arange(2)).reshape(-1)
        return self.joined(Branches.leaves(sums, path)), np.arange(len(self.feature), len(self.feature) + len(path))


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of unsigned numbers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _start(plan: Planting, tree: int) -> np.ndarray:
    return mixed(np.array([plan.seed * 1_000_003 + tree + 1], dtype="u8"))


def tried_features(plan: Planting, tree: int, path: np.ndarray, features: int) -> np.ndarray:
    """The features that each node tries, drawn anew for every node."""
    allowed = np.setdiff1d(np.arange(features), plan.barred)
    tried = min(plan.tried, len(allowed))
    order = mixed((path.astype("u8")[:, None] * np.uint64(features) + allowed.astype("u8")) ^ _start(plan, tree))
    return np.sort(allowed[np.argpartition(order, tried - 1, axis=1)[:, :tried]], axis=1)


@dataclass
class Sample:
    """Some binned rows, and how often each counts."""

    bins: np.ndarray
    label: np.ndarray
    count: np.ndarray

    def of(self, rows: np.ndarray | slice) -> Sample:
        if isinstance(rows, slice):
            return Sample(self.bins[rows], self.label[rows], self.count[rows])
        return Sample(self.bins.take(rows, axis=0), self.label.take(rows), self.count.take(rows))

    def total(self, plan: Planting, cell: np.ndarray | int, cells: int) -> np.ndarray:
        if plan.weights:
            classes = len(plan.weights)
            return np.bincount(cell * classes + self.label.astype("i8"), self.count, cells * classes).reshape(cells, -1)
        cell = np.broadcast_to(cell, len(self.label))
        return np.stack((np.bincount(cell, self.count, cells), np.bincount(cell, self.count * self.label, cells)), axis=1)

    def sums(self, plan: Planting, node: np.ndarray, tried: np.ndarray) -> np.ndarray:
        """The sums of the rows by tried feature, node and bin."""
        cells, width = len(tried) * plan.bins, self.bins.shape[1]
        found = np.zeros((tried.shape[1], cells, len(plan.weights) or 2))
        step = max(ROWS_AT_ONCE, cells)
        for begin in range(0, len(node), step):
            some, at = self.of(slice(begin, begin + step)), node[begin : begin + step]
            some = Sample(some.bins, some.label.astype("i8" if plan.weights else "f8"), some.count.astype("f8"))
            flat, start, first = some.bins.reshape(-1), np.arange(len(at)) * width, at * plan.bins
            for k, feature in enumerate(tried.T):
                found[k] += some.total(plan, first + flat.take(start + feature.take(at)), cells)
        return found.reshape(tried.shape[1], len(tried), plan.bins, -1)


def best_splits(plan: Planting, tried: np.ndarray, sums: Iterable[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Feature (-1 if no split helps), last bin of the left side, gain and left sums of each node's best split."""
    every = np.arange(len(tried))
    best = None
    for feature, found in zip(tried.T, sums, strict=True):
        left = found.cumsum(axis=1)
        whole = left[:, -1:]
        before = plan.score(whole)
        gain = plan.score(left) + plan.score(whole - left) - before
        last = gain.argmax(axis=1)
        most = gain[every, last]
        now = np.where(most > 1e-12 * before[:, 0], feature, -1), last, most, left[every, last]
        if best is None:
            best = now
            continue
        better = (now[0] >= 0) & ((best[0] < 0) | (most > best[2]))
        best = tuple(np.where(better if old.ndim == 1 else better[:, None], new, old) for new, old in zip(now, best, strict=True))
    return best


def grow_part(plan: Planting, tree: int, path: int, rows: Sample) -> Branches:
    """All that is below the node at ``path``, from its rows."""
    part = Branches.leaves(rows.total(plan, 0, 1), np.array([path]))
    node, nodes = np.zeros(len(rows.label), dtype="i8"), np.zeros(1, dtype="i8")
    while len(nodes := nodes[plan.can_split(part.sums[nodes], part.path[nodes])]):
        place = np.full(len(part.feature), -1)
        place[nodes] = np.arange(len(nodes))
        at = place[node]
        if (at < 0).any():
            kept = np.flatnonzero(at >= 0)
            rows, node, at = rows.of(kept), node[kept], at[kept]
        tried, found = tried_features(plan, tree, part.path[nodes], rows.bins.shape[1]), []
        for first in range(0, len(nodes), NODES_AT_ONCE):
            some = tried[first : first + NODES_AT_ONCE]
            inside = slice(None) if len(some) == len(nodes) else np.flatnonzero((at >= first) & (at < first + len(some)))
            found.append(best_splits(plan, some, rows.of(inside).sums(plan, at[inside] - first, some)))
        part, nodes = part.split(nodes, *map(np.concatenate, zip(*found, strict=True)))
        node = part.step(rows.bins, node)
    return part


def binned_blocks(rows: DataFrame, features: list[str], edges: list[list[float]], key: list[str], labels: list[str]) -> DataFrame:
    """The rows in blocks of many: ``keys``, ``bins`` and each label as bytes. Spread over as many tasks as can run at once."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bins = np.stack([np.searchsorted(e, batch[c].to_numpy()) for c, e in zip(features, edges, strict=True)], axis=1)
            found = {c: [batch[c].to_numpy(dtype="f8").tobytes()] for c in labels}
            yield pd.DataFrame({"keys": [batch["_key"].to_numpy().tobytes()], "bins": [bins.astype("u1").tobytes()], **found})

    numbers = [F.col(c).cast("double").alias(c) for c in dict.fromkeys([*features, *labels])]
    dealt = rows.select(F.xxhash64(*key).alias("_key"), *numbers).repartition(rows.sparkSession.sparkContext.defaultParallelism, "_key")
    return dealt.mapInPandas(packed, ", ".join(["keys binary", "bins binary", *[f"`{c}` binary" for c in labels]]))


def _samples(batches: list[pd.DataFrame], plan: Planting, features: int, label: str = "label", trees: Sequence[int] | None = None) -> Iterator[tuple[int, Sample]]:
    """What each tree, or each of ``trees``, draws of a task's rows. Rows without a label are left out."""
    if not batches:
        return
    joined = lambda column, kind: np.frombuffer(b"".join(b for batch in batches for b in batch[column]), dtype=kind)
    keys, labels, bins = joined("keys", "u8"), joined(label, "f8"), joined("bins", "u1").reshape(-1, features)
    if (known := ~np.isnan(labels)).sum() < len(labels):
        keys, labels, bins = keys[known], labels[known], bins[known]
    labels = labels.astype("u2") if plan.weights else labels
    for tree in range(plan.trees) if trees is None else trees:
        count = DRAWS[mixed(keys ^ _start(plan, tree)) >> np.uint64(48)]
        drawn = np.flatnonzero(count)
        yield tree, Sample(bins, labels, count).of(drawn)


def grow_from_copies(blocks: DataFrame, plans: dict[str, Planting], features: int) -> DataFrame:
    """The trees of a forest for each label, as columns ``label``, ``tree`` and ``branches``. Each task gets a copy of all rows."""
    wanted = [(label, tree) for label, plan in plans.items() for tree in range(plan.trees)]
    tasks = max(1, min(len(wanted), blocks.sparkSession.sparkContext.defaultParallelism))

    def grown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (batches := list(batches)):
            return
        own = wanted[int(batches[0]["task"].iloc[0]) :: tasks]
        for label in dict(own):
            for tree, sample in _samples(batches, plans[label], features, label, [tree for of, tree in own if of == label]):
                yield pd.DataFrame({"label": [label], "tree": [tree], "branches": [pickle.dumps(grow_part(plans[label], tree, 1, sample))]})

    copies = blocks.select("keys", "bins", *plans, F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"))
    return copies.repartitionById(tasks, "task").mapInPandas(grown, "label string, tree int, branches binary")


def _summed_level(blocks: DataFrame, plan: Planting, features: int, trees: list[Branches], nodes: list[np.ndarray]) -> dict[int, tuple[np.ndarray, ...]]:
    """The best splits of some nodes of each tree, from sums of all tasks."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree, rows in _samples(list(batches), plan, features):
            if not len(nodes[tree]):
                continue
            place = np.full(len(trees[tree].feature), -1)
            place[nodes[tree]] = np.arange(len(nodes[tree]))
            at = place[trees[tree].nodes(rows.bins)]
            inside = np.flatnonzero(at >= 0)
            tried = tried_features(plan, tree, trees[tree].path[nodes[tree]], features)
            found = rows.of(inside).sums(plan, at[inside], tried)
            yield pd.DataFrame({"tree": [tree], "sums": [found.tobytes()]})

    def chosen(key: tuple[int], parts: pd.DataFrame) -> pd.DataFrame:
        tried = tried_features(plan, key[0], trees[key[0]].path[nodes[key[0]]], features)
        total = sum(np.frombuffer(part) for part in parts["sums"]).reshape(tried.shape[1], len(tried), plan.bins, -1)
        whole = total[0].sum(axis=1)
        return pd.DataFrame({"tree": [key[0]], "splits": [pickle.dumps((whole, best_splits(plan, tried, total)))]})

    found = blocks.mapInPandas(summed, "tree int, sums binary").groupBy("tree").applyInPandas(chosen, "tree int, splits binary")
    return {r["tree"]: pickle.loads(r["splits"]) for r in found.collect()}


def grow_forest(blocks: DataFrame, label: str, features: int, rows: int, plan: Planting, task_rows: int = TASK_ROWS) -> DataFrame:
    """The trees, as columns ``tree`` and ``branches`` (a pickled ``Branches``). ``blocks`` come from ``binned_blocks``.

    ``rows`` is their number of rows. Nodes of more than ``task_rows`` rows are split by sums of all tasks.
    """
    blocks = blocks.select("keys", "bins", F.col(label).alias("label"))
    if 0 < rows <= task_rows:
        return checkpointed(grow_from_copies(blocks, {"label": plan}, features).drop("label"))
    size = len(plan.weights) or 2
    trees = [Branches.leaves(np.zeros((1, size)), np.ones(1, dtype="i8")) for _ in range(plan.trees)]
    large, small = ([np.zeros(k, dtype="i8") for _ in trees] for k in (1, 0))
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    while any(map(len, large)):
        found = _summed_level(blocks, plan, features, trees, large)
        for k, tree in enumerate(trees):
            if k not in found:
                large[k] = large[k][:0]
                continue
            whole, splits = found[k]
            tree.sums[large[k]] = whole
            trees[k], new = tree.split(large[k], *splits)
            new = new[plan.can_split(trees[k].sums[new], trees[k].path[new])]
            held = trees[k].sums[new].sum(axis=1) if plan.weights else trees[k].sums[new, 0]
            large[k], small[k] = new[held > task_rows], np.concatenate((small[k], new[held <= task_rows]))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree, sample in _samples(list(batches), plan, features):
            node = trees[tree].nodes(sample.bins)
            for at in small[tree].tolist():
                part = sample.of(np.flatnonzero(node == at)) if len(trees[tree].feature) > 1 else sample
                yield pd.DataFrame({"tree": [tree], "node": [at], "bins": [part.bins.tobytes()], "label": [part.label.tobytes()], "count": [part.count.tobytes()]})

    def grown(key: tuple[int, int], parts: pd.DataFrame) -> pd.DataFrame:
        joined = lambda column, kind: np.frombuffer(b"".join(parts[column]), dtype=kind)
        sample = Sample(joined("bins", "u1").reshape(-1, features), joined("label", "u2" if plan.weights else "f8"), joined("count", "u1"))
        part = grow_part(plan, key[0], int(trees[key[0]].path[key[1]]), sample)
        return pd.DataFrame({"tree": [key[0]], "node": [key[1]], "branches": [pickle.dumps(part)]})

    def whole(key: tuple[int], parts: pd.DataFrame) -> pd.DataFrame:
        tree = trees[key[0]]
        for at, part in sorted(zip(parts["node"], map(pickle.loads, parts["branches"]), strict=True), key=lambda p: p[0]):
            # The part's root takes the place of the node, its other nodes come last.
            part.left = np.where(part.left < 0, -1, part.left + len(tree.feature) - 1).astype("i4")
            for f in fields(part):
                getattr(tree, f.name)[at] = getattr(part, f.name)[0]
            tree = tree.joined(Branches(*[getattr(part, f.name)[1:] for f in fields(part)]))
        return pd.DataFrame({"tree": [key[0]], "branches": [pickle.dumps(tree)]})

    spark = blocks.sparkSession
    if any(map(len, small)):
        sent = blocks.mapInPandas(dealt, "tree int, node int, bins binary, label binary, count binary").repartition(max(plan.trees, 2), "tree", "node")
        parts = sent.groupBy("tree", "node").applyInPandas(grown, "tree int, node int, branches binary")
        done = checkpointed(parts.groupBy("tree").applyInPandas(whole, "tree int, branches binary"))
        ended = [k for k in range(plan.trees) if not len(small[k])]
    else:
        done, ended = None, list(range(plan.trees))
    if ended:
        rest = spark.createDataFrame([(k, bytearray(pickle.dumps(trees[k]))) for k in ended], "tree int, branches binary")
        done = rest if done is None else done.unionByName(rest)
    blocks.unpersist()
    return done


def as_forest(trees: DataFrame, edges: list[list[float]], plan: Planting) -> ForestModel:
    """A forest for classes as an MLlib model, written in its file format and loaded from there."""
    path = new_output_path(trees.sparkSession, "models/forest")
    numbers = "treeID int, id int, prediction double, impurity double, stats array<double>, count bigint, gain double, left int, feature int, threshold double"

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, tree in ((r.tree, pickle.loads(r.branches)) for batch in batches for r in batch.itertuples()):
            stats, inner = tree.sums * np.array(plan.weights), tree.feature >= 0
            size = np.maximum(stats.sum(axis=1), 1e-300)
            threshold = np.zeros(len(inner))
            threshold[inner] = [edges[f][b] for f, b in zip(tree.feature[inner], tree.last_bin[inner], strict=True)]
            yield pd.DataFrame({
                "treeID": number, "id": np.arange(len(inner)), "prediction": stats.argmax(axis=1).astype("f8"), "impurity": 1 - ((stats / size[:, None]) ** 2).sum(axis=1),
                "stats": list(stats), "count": tree.sums.sum(axis=1).astype("i8"), "gain": np.where(inner, tree.gain / size, -1.0), "left": tree.left, "feature": tree.feature, "threshold": threshold,
            })

    inner = F.col("feature") >= 0
    split = F.struct(
        F.col("feature").alias("featureIndex"), F.when(inner, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")
    )
    node = F.struct(
        "id", "prediction", "impurity", F.col("stats").alias("impurityStats"), F.col("count").alias("rawCount"), "gain", F.col("left").alias("leftChild"),
        F.when(inner, F.col("left") + 1).otherwise(-1).alias("rightChild"), split.alias("split"),
    )
    trees.mapInPandas(listed, numbers).select("treeID", node.alias("nodeData")).write.parquet(f"{path}/data")

    def described(name: str, **more: object) -> str:
        about = {"class": f"org.apache.spark.ml.classification.{name}", "timestamp": 0, "sparkVersion": spark_version, "uid": f"forest_{uuid.uuid4().hex[:12]}"}
        return json.dumps(about | {"paramMap": {"impurity": "gini", "numTrees": plan.trees}, "defaultParamMap": {}} | more)

    sizes, spark = {"numFeatures": len(edges), "numClasses": len(plan.weights)}, trees.sparkSession
    spark.range(1).select(F.lit(described("RandomForestClassificationModel", numTrees=plan.trees, **sizes))).write.text(f"{path}/metadata")
    each = described("DecisionTreeClassificationModel", paramMap={"impurity": "gini"}, **sizes)
    spark.range(plan.trees).select(F.col("id").cast("int").alias("_1"), F.lit(each).alias("_2"), F.lit(1.0).alias("_3")).coalesce(1).write.parquet(f"{path}/treesMetadata")
    return load_ensemble(path, ForestModel)
