"""Class-weighted MLlib candidates, training context, persistence and scoring.

A fitted model is a ``PipelineModel`` (standardization for the linear model,
vector assembly, classifier) stored together with the ``FeatureSpec`` that
produced its inputs, so scoring replays exactly the training projection.
"""

from __future__ import annotations

import json
import math
import random
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnscope.operators.boosting import BINS, Growth, as_model, bin_edges, boost
from txnscope.operators.ensembles import ENSEMBLES, copy_ensemble, load_ensemble
from txnscope.operators.feature_table import FeatureSpec
from txnscope.operators.forests import Planting, as_forest, binned_blocks, grow_forest
from txnscope.schema import LABEL, SEED, TRANSACTION_ID
from txnscope.sources.sinks import add_entry, new_output_path, newest_entry

WEIGHT = "_weight"


@dataclass(frozen=True)
class Candidate:
    """One learner setting. ``weight`` is 'balanced', 'positive' or None."""

    name: str
    kind: str
    weight: str | None
    trees: int = 100
    depth: int | None = 6
    rate: float = 0.1
    leaves: int | None = None
    c: float = 1.0
    max_iter: int = 3000


# Engine limit on tree depth; stands for "unlimited".
MAX_DEPTH = 30

CANDIDATES = (
    Candidate("logistic_regression", "logistic", "balanced", c=1.0, max_iter=3000),
    Candidate("random_forest", "forest", "balanced", trees=150, depth=None),
    Candidate("boosted_weighted", "gbt", "positive", trees=100, depth=6, rate=0.3),
    Candidate("boosted_balanced", "gbt", "balanced", trees=100, depth=8, rate=0.1, leaves=31),
    Candidate("boosted_unweighted", "gbt", None, trees=1000, depth=6, rate=0.03),
)


def candidate(name: str) -> Candidate:
    return {c.name: c for c in CANDIDATES}[name]


def class_weights(mode: str | None, counts: dict[int, int]) -> dict[int, float]:
    """Row weight of each class: balanced ``n / (2 n_class)``, positives 10, or 1."""
    if mode != "balanced":
        return {0: 1.0, 1: 10.0 if mode == "positive" else 1.0}
    n = sum(counts.values())
    return {0: 1.0, 1: 1.0} | {k: n / (len(counts) * v) for k, v in counts.items()}


def add_weights(df: DataFrame, mode: str | None, counts: dict[int, int]) -> DataFrame:
    """Row weights by class, see ``class_weights``."""
    weights = class_weights(mode, counts)
    return df.withColumn(WEIGHT, F.when(F.col(LABEL) == 1, F.lit(weights[1])).otherwise(F.lit(weights[0])))


def _scaler(features: list[str], scaling: dict[str, tuple[float, float]]) -> StandardScalerModel:
    """Subtracts the mean of each feature in ``scaling`` and divides by its scale; other features stay as they are."""
    means, scales = zip(*[scaling.get(c, (0.0, 1.0)) for c in features], strict=True)
    name = f"scaler_{uuid.uuid4().hex[:12]}"
    model = StandardScalerModel(JavaWrapper._new_java_obj("org.apache.spark.ml.feature.StandardScalerModel", name, Vectors.dense(scales), Vectors.dense(means)))
    return model._set(inputCol="unscaled", outputCol="features", withMean=True, withStd=True)


def boosted_trees(cand: Candidate, train: DataFrame, spec: FeatureSpec, counts: dict[int, int], progress: str | None) -> DataFrame:
    """The candidate's trees and the training loss after each; see ``boost``."""
    rows = add_weights(train, cand.weight, counts)
    return boost(rows, spec.features, LABEL, WEIGHT, Growth(cand.depth or MAX_DEPTH, cand.rate, cand.leaves), cand.trees, progress)


def fit(
    cand: Candidate, train: DataFrame, spec: FeatureSpec, counts: dict[int, int], scaling: dict[str, tuple[float, float]] | None = None, progress: str | None = None
) -> PipelineModel:
    """Fit one candidate on training rows of the feature table.

    ``scaling`` has the stored mean and scale of numeric features, which logistic regression needs. Boosting saves its
    progress under ``progress``, if given, and goes on from there.
    """
    rows = add_weights(train.withColumn(LABEL, F.col(LABEL).cast("double")), cand.weight, counts)
    assembler = VectorAssembler(inputCols=spec.features, outputCol="features", handleInvalid="keep")
    if cand.kind == "gbt":
        return PipelineModel([assembler, as_model(boosted_trees(cand, train, spec, counts, progress), len(spec.features))])
    if cand.kind == "forest":
        weights = class_weights(cand.weight, counts)
        plan = Planting(cand.trees, cand.depth or MAX_DEPTH, math.ceil(math.sqrt(len(spec.features))), SEED, BINS, (weights[0], weights[1]))
        edges = bin_edges(train, spec.features)
        blocks = binned_blocks(train, spec.features, edges, [TRANSACTION_ID], [LABEL])
        return PipelineModel([assembler, as_forest(grow_forest(blocks, LABEL, len(edges), train.count(), plan), edges, plan)])
    if cand.kind == "logistic":
        total = rows.agg(F.sum(WEIGHT)).first()[0]
        learner = LogisticRegression(labelCol=LABEL, weightCol=WEIGHT, maxIter=cand.max_iter, regParam=1 / (cand.c * total), standardization=False, tol=1e-6)
        pipeline = Pipeline(stages=[assembler.setOutputCol("unscaled"), _scaler(spec.features, scaling or {}), learner])
    else:
        raise ValueError(cand.kind)
    # A fresh model carries its training summary, with the training rows' plan, into every task that scores; the saved one does not.
    path = new_output_path(train.sparkSession, "models/fitted")
    pipeline.fit(rows).write().save(path)
    return PipelineModel.load(path)


def shortened(model: PipelineModel, trees: int) -> PipelineModel:
    """A forest's or boosted model's first ``trees`` trees, which are what a fit of so many trees could have given."""
    *before, learner = model.stages
    if learner.getNumTrees <= trees:
        return model
    spark = SparkSession.active()
    path = new_output_path(spark, "models/shortened")
    copy_ensemble(spark, learner.path, path, trees)
    return PipelineModel([*before, load_ensemble(path, type(learner))])


def probability(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = (TRANSACTION_ID,)) -> DataFrame:
    """Class-1 probability per row, with the ``keep`` columns carried through the transform."""
    rows = df
    if WEIGHT not in rows.columns:
        rows = rows.withColumn(WEIGHT, F.lit(1.0))
    if LABEL not in rows.columns:
        rows = rows.withColumn(LABEL, F.lit(None).cast("double"))
    out = model.transform(rows)
    cols = [c for c in keep if c in out.columns]
    return out.select(*cols, vector_to_array("probability")[1].alias("fraud_probability"))


def save(spark: SparkSession, model: PipelineModel, spec: FeatureSpec, path: str, cand: Candidate | None = None) -> str:
    """Add the pipeline, its feature spec and its settings to the versions under ``path``; ``load`` reads the newest."""
    version, learner = uuid.uuid4().hex[:12], model.stages[-1]
    kind = next((name for name, found in ENSEMBLES.items() if type(learner) is found), "")
    if kind:
        # The trees are large, so their files are copied.
        copy_ensemble(spark, learner.path, f"{path}/{version}/trees")
        model = PipelineModel(model.stages[:-1])
    model.write().save(f"{path}/{version}/pipeline")
    add_entry(spark, f"{path}/versions", version=version, trees=kind, spec=spec.to_json(), setting=json.dumps(asdict(cand) if cand else {}))
    return path


def load(spark: SparkSession, path: str) -> tuple[PipelineModel, FeatureSpec]:
    """Load a saved model; a missing model raises ``FileNotFoundError``."""
    try:
        saved = newest_entry(spark, f"{path}/versions")
    except AnalysisException as err:
        raise FileNotFoundError(f"no saved model at {path}") from err
    model = PipelineModel.load(f"{path}/{saved['version']}/pipeline")
    if saved["trees"]:
        model = PipelineModel([*model.stages, load_ensemble(f"{path}/{saved['version']}/trees", ENSEMBLES[saved["trees"]])])
    return model, FeatureSpec.from_json(saved["spec"])


def saved_setting(spark: SparkSession, path: str) -> Candidate:
    """The kind and settings of the model saved last under ``path``; a missing model raises ``FileNotFoundError``."""
    try:
        return Candidate(**json.loads(newest_entry(spark, f"{path}/versions")["setting"]))
    except AnalysisException as err:
        raise FileNotFoundError(f"no saved model at {path}") from err


def explain(model: PipelineModel, rows: DataFrame, means: dict[str, float], key: str = TRANSACTION_ID, most: int = 3) -> DataFrame:
    """The features that raise each row's probability most: ``key``, ``rank``, ``feature``, ``effect`` and ``fraud_probability``.

    ``rows`` has the key, the features named in ``means``, and ``fraud_probability``. A feature's effect is what the
    probability loses when that feature alone takes its mean. Only effects above 0 count, ties go by name.
    """
    names = sorted(means)
    changed = rows.withColumn("_changed", F.explode(F.lit(names)))
    changed = changed.withColumns({c: F.when(F.col("_changed") == c, F.lit(means[c])).otherwise(F.col(c)) for c in names})
    was = changed.withColumnRenamed("fraud_probability", "_was")
    effects = probability(model, was, (key, "_changed", "_was")).withColumn("effect", F.col("_was") - F.col("fraud_probability")).where("effect > 0")
    ranked = effects.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("effect"), "_changed")))
    return ranked.where(F.col("rank") <= most).select(key, "rank", F.col("_changed").alias("feature"), "effect", F.col("_was").alias("fraud_probability"))


def feature_importance(model: PipelineModel, spec: FeatureSpec) -> dict[str, float]:
    """Each feature's share: of the gain of splits for trees, of absolute scaled coefficients for logistic regression."""
    learner = model.stages[-1]
    raw = learner.featureImportances if hasattr(learner, "featureImportances") else learner.coefficients
    sizes = abs(raw.toArray())
    return dict(zip(spec.features, (sizes / (sizes.sum() or 1.0)).tolist(), strict=True))


def search_grid(cand: Candidate) -> list[Candidate]:
    """The tuning settings tried for a winner (random draws with the seed where sampled)."""
    if cand.kind == "gbt" and cand.weight is None:
        return [cand]
    if cand.kind == "gbt":
        grid = [replace(cand, trees=t, depth=d, rate=r) for t in (200, 300, 400) for d in (4, 6, 8) for r in (0.01, 0.05, 0.1)]
        return random.Random(SEED).sample(grid, 10)
    if cand.kind == "forest":
        return [replace(cand, trees=t, depth=d) for t in (200, 300, 400) for d in (None, 10, 20)]
    if cand.kind == "logistic":
        return [replace(cand, c=c) for c in (0.01, 0.1, 1.0, 10.0)]
    raise ValueError(cand.kind)
