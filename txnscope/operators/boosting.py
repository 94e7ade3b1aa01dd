"""Gradient boosting on binned features that saves its progress and can be cut short.

Rounds are grown in batches. A finished batch is one table: every training row with its binned features and its margin,
and every new tree with the training loss after it. A fit that was stopped goes on from the last finished batch, and the
first trees of a long fit are those of a short one. The trees become a ``GBTClassificationModel``, which scores in the JVM.

Up to ``TASK_ROWS`` rows are grown by one task, a whole batch of rounds at a time: it sums them as fast as many tasks would
start a job. More rows are kept in memory by many tasks. For each level these sum the gradients of their rows by node,
feature and bin, and only the sums, whose number does not depend on the rows, are added up and looked at.
Gradients are rounded to a unit so large that sums are exact. So they don't depend on how the rows are dealt.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark import __version__ as spark_version
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators.ensembles import BoostedModel, load_ensemble
from txnscope.sources.sinks import add_entry, new_output_path, newest_entry, write_stage

BINS = 64
TASK_ROWS = 1_000_000
SAVED_ROUNDS = 100
#: Added to the curvature of each leaf, and the least curvature of a leaf.
PENALTY, LEAST_CURVATURE = 1.0, 0.1

STATE = "bins binary, label double, weight double, margin double, round int, loss double, nodes string"
#: A node as MLlib stores it.
NODES = """array<struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, leftChild int,
    rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>>"""


@dataclass(frozen=True)
class Growth:
    """How trees grow. ``leaves`` limits the leaves of a tree where set."""

    depth: int
    rate: float
    leaves: int | None = None


@dataclass
class Splits:
    """Nodes by number. ``feature`` is -1 for leaves; rows with a bin up to ``last_bin`` go to ``left``, others to the next number."""

    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray

    def step(self, bins: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Each row's node one level down, or the same if it is a leaf."""
        feature = self.feature.take(node)
        right = bins.reshape(-1).take(np.arange(0, bins.size, bins.shape[1]) + feature) > self.last_bin.take(node)
        return np.where(feature < 0, node, self.left.take(node) + right)

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        node = np.zeros(len(bins), dtype="i4")
        while (self.feature.take(node) >= 0).any():
            node = self.step(bins, node)
        return node


@dataclass
class Tree(Splits):
    value: np.ndarray
    gain: np.ndarray
    curvature: np.ndarray


def bin_edges(rows: DataFrame, features: list[str], bins: int = BINS) -> list[list[float]]:
    """Upper ends of each feature's bins but the last, from approximate quantiles; none for a constant."""
    shares = [k / (bins - 1) for k in range(bins - 1)]
    found = rows.agg(*[F.percentile_approx(c, shares).alias(f"q{k}") for k, c in enumerate(features)], *[F.max(c).alias(f"m{k}") for k, c in enumerate(features)]).first()
    return [sorted({x for x in found[f"q{k}"] or [] if x < found[f"m{k}"]}) for k in range(len(features))]


def to_bins(rows: DataFrame, features: list[str], edges: list[list[float]], *kept: str) -> DataFrame:
    """The ``kept`` columns, and all features of a row as one byte each in ``bins``."""

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.stack([np.searchsorted(e, batch[c].to_numpy()) for c, e in zip(features, edges, strict=True)], axis=1).astype("u1")
            yield batch[list(kept)].assign(bins=[row.tobytes() for row in found])

    types = dict(rows.dtypes)
    return rows.select(*kept, *features).mapInPandas(binned, ", ".join([*[f"`{c}` {types[c]}" for c in kept], "bins binary"]))


@dataclass
class Block:
    """Some training rows, by column. ``pairs`` has the columns of ``packed_bins`` two by two, which halves the passes over the rows."""

    bins: np.ndarray
    pairs: np.ndarray
    places: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray

    def pull(self, unit: float) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and curvature of each row's log loss."""
        chance = 1 / (1 + np.exp(-self.margin))
        return exact(self.weight * (chance - self.label), unit), exact(self.weight * chance * (1 - chance), unit)

    def loss(self, unit: float) -> float:
        return float(exact(self.weight * np.logaddexp(0, np.where(self.label > 0.5, -self.margin, self.margin)), unit).sum())

    def sums(self, node: np.ndarray, pull: tuple[np.ndarray, np.ndarray], asked: np.ndarray, nodes: int) -> np.ndarray:
        """Gradients and curvatures of the rows in the ``asked`` nodes, by node, feature and bin."""
        slot = np.full(nodes, -1)
        slot[asked] = np.arange(len(asked)) * BINS**2
        start, columns = slot[node], self.pairs.T
        if len(asked) < nodes:
            rows = np.flatnonzero(start >= 0)
            start, pull, columns = start[rows], [values[rows] for values in pull], (column[rows] for column in columns)
        total, cell = np.zeros((2, 2 * self.pairs.shape[1] + 1, len(asked), BINS)), np.empty_like(start)
        for k, column in enumerate(columns):
            np.add(start, column, out=cell)
            for part, values in enumerate(pull):
                both = np.bincount(cell, values, len(asked) * BINS**2).reshape(-1, BINS, BINS)
                total[part, 2 * k], total[part, 2 * k + 1] = both.sum(axis=2), both.sum(axis=1)
        found = total.transpose(2, 1, 3, 0).reshape(len(asked), -1, 2)[:, self.places]
        # What is in none of a feature's other bins is in its first.
        found[:, :, 0] = total[:, 0].sum(axis=2).T[:, None] - found[:, :, 1:].sum(axis=2)
        return found

    def grown(self, tree: Tree, node: np.ndarray | None = None) -> Block:
        """The block with the tree's values added to its margins. ``node`` says where each row is in the tree, if known."""
        return replace(self, margin=self.margin + tree.value[tree.nodes(self.bins) if node is None else node])


def exact(values: np.ndarray, unit: float) -> np.ndarray:
    """The nearest multiples of ``unit``, a power of 2; their sums are exact in any order."""
    return np.rint(values / unit) * unit


def sum_unit(rows: int, most: float) -> float:
    """The unit in which so many values of up to 32 times ``most`` have exact sums."""
    return 2.0 ** (math.frexp(max(rows, 1) * max(most, 1e-9))[1] + 5 - 52)


def packed_bins(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of which no row has more than one outside its first bin share a column, as the dummies of a category do.

    Returns the columns, and for each feature and bin its place among the bins of all columns; unused bins have the place
    after the last column. The number of columns is even; the last may be empty.
    """
    columns, used, shared = [], [], np.full((bins.shape[1], BINS), -1)
    for k, values in enumerate(np.asfortranarray(bins).T):
        most = int(values.max(initial=0))
        room = (c for c in range(len(columns)) if used[c] + most < BINS and not (values.astype(bool) & columns[c].astype(bool)).any())
        column = next(room, len(columns))
        if column == len(columns):
            columns.append(np.zeros(len(values), dtype="u1"))
            used.append(0)
        columns[column] += np.where(values > 0, values + np.uint8(used[column]), 0).astype("u1")
        shared[k, 1 : most + 1] = column * BINS + used[column] + np.arange(1, most + 1)
        used[column] += most
    if len(columns) % 2:
        columns.append(np.zeros(len(bins), dtype="u1"))
    return np.stack(columns, axis=1), np.where(shared < 0, len(columns) * BINS, shared)


def _block(rows: pd.DataFrame, features: int) -> Block:
    bins = np.frombuffer(b"".join(rows["bins"]), dtype="u1").reshape(-1, features)
    packed, places = packed_bins(bins)
    pairs = np.asfortranarray(packed[:, ::2].astype("u2") * BINS + packed[:, 1::2])
    return Block(bins, pairs, places, *(rows[c].to_numpy(dtype="f8", copy=True) for c in ("label", "weight", "margin")))


def grow_tree(level_sums: Callable[[Tree, np.ndarray], np.ndarray], growth: Growth) -> Tree:
    """A tree grown level by level. ``level_sums`` gives the sums of the asked nodes by feature and bin."""
    empty = lambda kind: np.full(1, -1, dtype=kind)
    tree = Tree(empty("i4"), empty("i4"), empty("i4"), np.zeros(1), np.zeros(1), np.zeros(1))
    score = lambda s: s[..., 0] ** 2 / (s[..., 1] + PENALTY)
    value = lambda s: -growth.rate * s[..., 0] / (s[..., 1] + PENALTY)
    nodes = np.zeros(1, dtype="i4")
    total = level_sums(tree, nodes)
    for level in range(growth.depth):
        if level:
            # Only the smaller child of each node is summed; the other has the rest of the node.
            smaller = (sums[1::2, 1] < sums[::2, 1]).astype("i4")
            found, pair = level_sums(tree, nodes[::2] + smaller), np.arange(len(order))
            total = np.stack((total[order] - found,) * 2, axis=1)
            total[pair, smaller] = found
            total = total.reshape(-1, *found.shape[1:])
        left = total.cumsum(axis=2)
        whole = left[:, :1, -1:]
        right = whole - left
        tree.curvature[nodes], tree.value[nodes] = whole[:, 0, 0, 1], value(whole[:, 0, 0])
        gain = np.where((left[..., 1] >= LEAST_CURVATURE) & (right[..., 1] >= LEAST_CURVATURE), score(left) + score(right) - score(whole), 0)
        gain = gain.reshape(len(nodes), -1)
        best = gain.argmax(axis=1)
        most = gain[np.arange(len(nodes)), best]
        order = np.argsort(-most, kind="stable")
        room = len(order) if growth.leaves is None else max(0, growth.leaves - int((tree.feature < 0).sum()))
        order = np.sort(order[:room][most[order[:room]] > 1e-9])
        if not len(order):
            break
        split, (feature, last_bin) = nodes[order], np.divmod(best[order], left.shape[2])
        first = len(tree.feature) + 2 * np.arange(len(order), dtype="i4")
        tree.feature[split], tree.last_bin[split], tree.left[split], tree.gain[split] = feature, last_bin, first, most[order]
        sums = np.stack((left[order, feature, last_bin], right[order, feature, last_bin]), axis=1).reshape(-1, 2)
        leaf = np.full(len(sums), -1, dtype="i4")
        added = Tree(leaf, leaf, leaf, value(sums), np.zeros(len(sums)), sums[:, 1])
        tree = Tree(*[np.concatenate((getattr(tree, k), getattr(added, k))) for k in Tree.__dataclass_fields__])
        nodes = np.arange(first[0], len(tree.feature), dtype="i4")
    return tree


def _stored(tree: Tree, edges: list[list[float]]) -> str:
    """The nodes as MLlib stores them. Its margins are half as large, and it multiplies a node's gain by its size."""
    nodes = []
    for k, feature in enumerate(tree.feature.tolist()):
        size, left, leaf = float(tree.curvature[k]), int(tree.left[k]), feature < 0
        split = {"featureIndex": feature, "leftCategoriesOrThreshold": [] if leaf else [edges[feature][tree.last_bin[k]]], "numCategories": -1}
        nodes.append({
            "id": k, "prediction": float(tree.value[k]) / 2, "impurity": 0.0, "impurityStats": [size, 0.0, 0.0], "rawCount": 0,
            "gain": -1.0 if leaf else float(tree.gain[k]) / size, "leftChild": left, "rightChild": -1 if leaf else left + 1, "split": split,
        })
    return json.dumps(nodes)


STATE_COLUMNS = [x.split(" ")[0] for x in STATE.split(", ")]


def _in_one_task(state: DataFrame, edges: list[list[float]], growth: Growth, first: int, last: int) -> DataFrame:
    """The rows and the new trees after rounds ``first`` to ``last``, all grown by one task."""

    def grown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (batches := list(batches)):
            return
        rows = pd.concat(batches, ignore_index=True)
        block = _block(rows, len(edges))
        unit = sum_unit(len(rows), block.weight.max())
        whole = exact(block.weight, unit).sum()
        for k in range(first, last + 1):
            node, pull = np.zeros(len(rows), dtype="i4"), block.pull(unit)

            def level_sums(tree: Tree, asked: np.ndarray) -> np.ndarray:
                nonlocal node
                node = tree.step(block.bins, node)
                return block.sums(node, pull, asked, len(tree.feature))

            tree = grow_tree(level_sums, growth)
            block = block.grown(tree, tree.step(block.bins, node))
            yield pd.DataFrame({"round": [k], "loss": [block.loss(unit) / whole], "nodes": [_stored(tree, edges)]}).reindex(columns=STATE_COLUMNS)
        yield rows.assign(margin=block.margin)

    return state.coalesce(1).mapInPandas(grown, STATE)


def _in_many_tasks(state: DataFrame, edges: list[list[float]], growth: Growth, first: int, last: int) -> DataFrame:
    """As ``_in_one_task``, with the rows spread over as many tasks as can run at once, and a job for each level."""
    spark, features = state.sparkSession, len(edges)
    used = np.arange(BINS) <= np.array([len(e) for e in edges])[:, None]
    about = state.agg(F.count("weight"), F.max("weight")).first()
    unit = sum_unit(*about)

    def blocks_of(rows: Iterator) -> Iterator[Block]:
        if found := [tuple(r) for r in rows]:
            yield _block(pd.DataFrame(found, columns=["bins", "label", "weight", "margin"]), features)

    def kept(blocks: RDD) -> RDD:
        return blocks.persist(StorageLevel.MEMORY_AND_DISK)

    dealt = state.select("bins", "label", "weight", "margin").repartition(spark.sparkContext.defaultParallelism)
    blocks, trees, losses = kept(dealt.rdd.mapPartitions(blocks_of)), [], []
    whole = blocks.map(lambda b: float(exact(b.weight, unit).sum())).sum()
    for _ in range(first, last + 1):

        def level_sums(tree: Tree, asked: np.ndarray, blocks: RDD = blocks) -> np.ndarray:
            total = np.zeros((len(asked), features, BINS, 2))
            total[:, used] = blocks.map(lambda b: b.sums(tree.nodes(b.bins), b.pull(unit), asked, len(tree.feature))[:, used]).treeReduce(np.add)
            return total

        trees.append(tree := grow_tree(level_sums, growth))
        before, blocks = blocks, kept(blocks.map(lambda b, tree=tree: b.grown(tree)))
        losses.append(blocks.map(lambda b: b.loss(unit)).sum() / whole)
        before.unpersist()
    blocks.unpersist()

    def moved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bins = np.frombuffer(b"".join(rows["bins"]), dtype="u1").reshape(-1, features)
            margin = rows["margin"].to_numpy(copy=True)
            for tree in trees:
                margin += tree.value[tree.nodes(bins)]
            yield rows.assign(margin=margin)

    new = [(k, loss, _stored(tree, edges)) for k, loss, tree in zip(range(first, last + 1), losses, trees, strict=True)]
    found = spark.createDataFrame(new, "round int, loss double, nodes string")
    return state.mapInPandas(moved, STATE).unionByName(found, allowMissingColumns=True)


def boost(
    rows: DataFrame, features: list[str], label: str, weight: str, growth: Growth, rounds: int, path: str | None = None, task_rows: int = TASK_ROWS
) -> DataFrame:
    """``rounds`` boosted trees for the log loss of ``label`` (0 or 1): columns ``round``, ``loss`` and ``nodes``.

    With a ``path``, progress is listed there, and a later call with the same path goes on from it; it must then get
    the same rows and ``growth``. Features must not be null. Without rows there are no trees.
    """
    spark = rows.sparkSession
    listing = f"{path or new_output_path(spark, 'boosting')}/progress"
    try:
        now = newest_entry(spark, listing)
    except AnalysisException:
        edges = bin_edges(rows, features)
        inputs = rows.select(F.col(label).cast("double").alias("label"), F.col(weight).cast("double").alias("weight"), F.lit(0.0).alias("margin"), *features)
        binned = to_bins(inputs, features, edges, "label", "weight", "margin")
        fields = [f"CAST({name} AS {kind}) AS {name}" for name, kind in (x.split(" ") for x in STATE.split(", ")) if name in binned.columns]
        empty = [f"CAST(NULL AS {kind}) AS {name}" for name, kind in (x.split(" ") for x in STATE.split(", ")) if name not in binned.columns]
        start = new_output_path(spark, "boosting/rounds")
        write_stage(binned.selectExpr(*fields, *empty), start)
        add_entry(spark, listing, rounds="0", table=start, edges=json.dumps(edges))
        now = newest_entry(spark, listing)
    edges = json.loads(now["edges"])
    while (done := int(now["rounds"])) < rounds:
        state = spark.read.schema(STATE).parquet(now["table"]).where("nodes IS NULL")
        grown = _in_one_task if state.count() <= task_rows else _in_many_tasks
        last, table = min(rounds, done + SAVED_ROUNDS), new_output_path(spark, "boosting/rounds")
        write_stage(grown(state, edges, growth, done + 1, last), table)
        add_entry(spark, listing, rounds=str(last), table=table, edges=now["edges"])
        now = newest_entry(spark, listing)
    tables = [r["table"] for r in spark.read.parquet(listing).select("table").distinct().collect()]
    trees = spark.read.schema(STATE).parquet(*tables).where(F.col("nodes").isNotNull() & (F.col("round") <= rounds))
    return trees.select("round", "loss", "nodes")


def as_model(trees: DataFrame, features: int) -> BoostedModel:
    """The trees as an MLlib model, written in its file format and loaded from there."""
    spark = trees.sparkSession
    path, count = new_output_path(spark, "models/boosted"), trees.count()

    def described(name: str, **more: object) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{name}", "timestamp": 0, "sparkVersion": spark_version, "uid": f"boosted_{uuid.uuid4().hex[:12]}", "paramMap": {"impurity": "variance"}, "defaultParamMap": {}} | more)

    about = described("classification.GBTClassificationModel", numFeatures=features, numTrees=count)
    spark.range(1).select(F.lit(about)).write.text(f"{path}/metadata")
    number = (F.col("round") - 1).cast("int")
    each = trees.select(number.alias("_1"), F.lit(described("regression.DecisionTreeRegressionModel")).alias("_2"), F.lit(1.0).alias("_3"))
    each.coalesce(1).write.parquet(f"{path}/treesMetadata")
    trees.select(number.alias("treeID"), F.explode(F.from_json("nodes", NODES)).alias("nodeData")).write.parquet(f"{path}/data")
    return load_ensemble(path, BoostedModel)
