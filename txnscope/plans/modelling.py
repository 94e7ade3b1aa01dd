"""Training, selection, tuning, evaluation and batch scoring jobs.

Training follows one fixed order so no information leaks from validation or
test rows: derive the features over all prepared rows (windows look only
backwards), split by time, fit the feature spec (vocabulary, fills, pruning)
and any scaling on the training split, then fit the candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import metrics, models
from txnscope.operators.cleaning import prepare
from txnscope.operators.encoding import dummy_name
from txnscope.operators.feature_table import NUMERIC_FEATURES, FeatureSpec, apply_feature_spec, fit_feature_spec
from txnscope.operators.features import derive_features
from txnscope.operators.ranking import global_position
from txnscope.operators.schema_checks import align_status, require_columns
from txnscope.operators.splitting import exact_sample, seeded_hash
from txnscope.plans.features import fit_standard_scaler, labelled_split
from txnscope.plans.inputs import dictionary, fingerprint, fixes, inbox_payments, raw_payments
from txnscope.schema import (
    BATCH_FILE, CATEGORY_COLUMNS, IDENTIFIERS, LABEL, LINE_NO, METADATA_COLUMNS, RECEIVED_AT, TIMESTAMP, TRANSACTION_ID,
)
from txnscope.sources.sinks import checkpointed, new_output_path, output_root, reuse_or_write, write_report, write_stage
from txnscope.sources.tables import expected_names

FOLDS = 3


@dataclass
class TrainingContext:
    table: DataFrame  # id, label, split and feature columns
    spec: FeatureSpec
    counts: dict[int, int]  # training rows per class
    scaling: dict[str, tuple[float, float]]  # stored mean and scale of numeric features

    def rows(self, split: str) -> DataFrame:
        return self.table.where(F.col("split") == split)

    def fit(self, cand: models.Candidate, rows: DataFrame, progress: str | None = None) -> PipelineModel:
        return models.fit(cand, rows, self.spec, self.counts, self.scaling, progress)


def training_context(spark: SparkSession, data_dir: str) -> TrainingContext:
    """Split labelled feature rows by time, fit the feature spec on train and write the table."""
    split = labelled_split(spark, data_dir)
    key = fingerprint(spark, data_dir)
    spec_rows = reuse_or_write(
        spark, "feature_spec", key,
        lambda: spark.createDataFrame([(fit_feature_spec(split.where(F.col("split") == "train")).to_json(),)], "spec string"),
    )
    spec = FeatureSpec.from_json(spec_rows.first()["spec"])
    table = reuse_or_write(spark, "training_table", key, lambda: apply_feature_spec(split, spec))
    counts = {int(r[0]): int(r[1]) for r in table.where(F.col("split") == "train").groupBy(LABEL).count().collect()}
    scaling = {r["column_name"]: (r["mean"] or 0.0, r["scale"]) for r in fit_standard_scaler(spark, data_dir).collect()}
    return TrainingContext(table, spec, counts, scaling)


def candidate_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where candidate ``name`` trained on these inputs is saved."""
    return f"{output_root(spark)}/models/{name}-{fingerprint(spark, data_dir)}"


def train_candidate(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fit candidate ``name`` on all training rows, save it, and score the validation rows. A stopped boosting fit goes on."""
    ctx = training_context(spark, data_dir)
    path = candidate_path(spark, data_dir, name)
    model = ctx.fit(models.candidate(name), ctx.rows("train"), path)
    models.save(spark, model, ctx.spec, path, models.candidate(name))
    return models.probability(model, ctx.rows("validation"))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced L2 logistic regression (C = 1) on standardized features; validation probabilities."""
    return train_candidate(spark, data_dir, "logistic_regression")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced random forest of 150 full-depth trees; validation probabilities."""
    return train_candidate(spark, data_dir, "random_forest")


def train_boosted_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100 rounds, depth 6, rate 0.3), fraud rows weighted 10; validation probabilities."""
    return train_candidate(spark, data_dir, "boosted_weighted")


def train_boosted_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced boosted trees (100 rounds, at most 31 leaves, rate 0.1); validation probabilities."""
    return train_candidate(spark, data_dir, "boosted_balanced")


def train_boosted_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted boosted trees (1,000 rounds, depth 6); validation probabilities."""
    return train_candidate(spark, data_dir, "boosted_unweighted")


def side_by_side(spark: SparkSession, job: Callable, inputs: list) -> list:
    """``job`` of every input, in order; Spark runs their tasks side by side."""
    with ThreadPoolExecutor(max(1, min(len(inputs), spark.sparkContext.defaultParallelism))) as pool:
        return list(pool.map(job, inputs))


def leaderboard(spark: SparkSession, data_dir: str, ctx: TrainingContext) -> DataFrame:
    """Fit every candidate on the 30% comparison sample and rank on validation. Finished candidates are kept if it stops."""
    key = fingerprint(spark, data_dir)

    def sampled() -> DataFrame:
        return ctx.rows("train").join(exact_sample(ctx.rows("train").select(TRANSACTION_ID)), TRANSACTION_ID, "left_semi")

    sample = reuse_or_write(spark, "comparison_rows", key, sampled)

    def judged(cand: models.Candidate) -> DataFrame:
        model = ctx.fit(cand, sample, f"{candidate_path(spark, data_dir, cand.name)}-sample")
        scored = checkpointed(models.probability(model, ctx.rows("validation"), (TRANSACTION_ID, LABEL)))
        ranked = metrics.ranking_metrics(scored, LABEL, "fraud_probability").select("roc_auc", F.col("average_precision").alias("pr_auc"))
        # Both are single rows.
        return ranked.crossJoin(metrics.threshold_metrics(scored, LABEL, "fraud_probability", 0.5).select("f1"))

    found = side_by_side(spark, lambda c: reuse_or_write(spark, f"judged-{c.name}", key, lambda: judged(c)).first(), list(models.CANDIDATES))
    board = spark.createDataFrame([(c.name, *row) for c, row in zip(models.CANDIDATES, found, strict=True)], "model string, roc_auc double, pr_auc double, f1 double")
    write_report(board, new_output_path(spark, "leaderboard"))
    return board


def shared_leaderboard(spark: SparkSession, data_dir: str, ctx: TrainingContext) -> DataFrame:
    """The leaderboard for these inputs, computed once and read back by later jobs."""
    return reuse_or_write(spark, "leaderboard", fingerprint(spark, data_dir), lambda: leaderboard(spark, data_dir, ctx))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five candidates fitted on the comparison sample, with validation ROC AUC, PR AUC and F1."""
    return shared_leaderboard(spark, data_dir, training_context(spark, data_dir))


def best_of(board: DataFrame) -> DataFrame:
    """The candidate with the highest validation PR AUC, ties by name."""
    return board.orderBy(F.desc_nulls_last("pr_auc"), F.asc("model")).limit(1).select("model", "pr_auc")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard's winner by validation average precision."""
    return best_of(model_leaderboard(spark, data_dir))


def stratified_folds(train: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Label-stratified folds: rows ranked by (label, seeded hash), dealt round-robin."""
    ranked = global_position(train, [F.col(LABEL).asc(), seeded_hash(TRANSACTION_ID).asc(), F.col(TRANSACTION_ID).asc()], "_pos")
    return ranked.withColumn("_fold", F.pmod(F.col("_pos"), F.lit(folds)).cast("int")).drop("_pos")


def tune(spark: SparkSession, data_dir: str, ctx: TrainingContext, winner: str) -> DataFrame:
    """Search the winner's grid by mean 3-fold average precision; one row per setting, with the choice marked.

    Settings that differ only in their number of trees share one fit per fold, judged after each of those numbers.
    The scores of each fit are kept as soon as it is done, so a stopped search goes on.
    """
    grid, key = models.search_grid(models.candidate(winner)), fingerprint(spark, data_dir)
    folded = reuse_or_write(spark, "folds", key, lambda: stratified_folds(ctx.rows("train")))
    fits: dict[models.Candidate, list[models.Candidate]] = {}
    for cand in grid if len(grid) > 1 else []:
        fits.setdefault(replace(cand, trees=0), []).append(cand)

    def judged(task: tuple[int, int]) -> dict[tuple[models.Candidate, int], float]:
        number, fold = task
        settings = sorted(list(fits.values())[number], key=lambda c: c.trees)

        def scores() -> DataFrame:
            name = f"{winner}-{number}-{fold}"
            model = ctx.fit(settings[-1], folded.where(F.col("_fold") != fold), f"{candidate_path(spark, data_dir, name)}-fold")
            rows = []
            for cand in settings:
                part = model if cand == settings[-1] else models.shortened(model, cand.trees)
                scored = models.probability(part, folded.where(F.col("_fold") == fold), (TRANSACTION_ID, LABEL))
                rows.append((cand.trees, metrics.ranking_metrics(scored, LABEL, "fraud_probability").first()["average_precision"]))
            return spark.createDataFrame(rows, "trees int, ap double")

        found = {r["trees"]: r["ap"] for r in reuse_or_write(spark, f"tuned-{winner}-{number}-{fold}", key, scores).collect()}
        return {(cand, fold): found[cand.trees] or 0.0 for cand in settings}

    tasks = [(number, fold) for number in range(len(fits)) for fold in range(FOLDS)]
    found = {k: ap for part in side_by_side(spark, judged, tasks) for k, ap in part.items()}
    means = {cand: sum(found[cand, k] for k in range(FOLDS)) / FOLDS if found else None for cand in grid}
    chosen = min(grid, key=lambda c: (-(means[c] or 0.0), c.trees, c.depth or models.MAX_DEPTH + 1))
    rows = []
    for cand in grid:
        trees, depth = (None, None) if cand.kind == "logistic" else (cand.trees, cand.depth)
        rows.append((trees, depth, cand.rate if cand.kind == "gbt" else None, cand.c if cand.kind == "logistic" else None, means[cand], cand == chosen))
    return spark.createDataFrame(rows, "trees int, depth int, rate double, c double, mean_ap double, chosen boolean")


def shared_tuning(spark: SparkSession, data_dir: str, ctx: TrainingContext, winner: str) -> tuple[DataFrame, models.Candidate]:
    """The tuning trials for these inputs and winner, computed once; returns them and the chosen setting."""
    trials = reuse_or_write(spark, f"tuning-{winner}", fingerprint(spark, data_dir), lambda: tune(spark, data_dir, ctx, winner))
    row = trials.where("chosen").first()
    base = models.candidate(winner)
    chosen = replace(
        base,
        trees=row["trees"] if row["trees"] is not None else base.trees,
        depth=row["depth"] if base.kind != "logistic" else base.depth,
        rate=row["rate"] if row["rate"] is not None else base.rate,
        c=row["c"] if row["c"] is not None else base.c,
    )
    return trials, chosen


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on these inputs is saved."""
    return f"{output_root(spark)}/models/fraud_model-{fingerprint(spark, data_dir)}"


def tuned_model(spark: SparkSession, data_dir: str, ctx: TrainingContext) -> DataFrame:
    """Tune the leaderboard's winner, refit it on all training rows and save it for scoring; returns the trials."""
    winner = best_of(shared_leaderboard(spark, data_dir, ctx)).first()["model"]
    trials, chosen = shared_tuning(spark, data_dir, ctx, winner)
    path = model_path(spark, data_dir)
    try:
        models.load(spark, path)
    except FileNotFoundError:
        # Unchanged settings go on from, or take over, what the candidate's own training has fitted on the same rows.
        progress = candidate_path(spark, data_dir, winner) if chosen == models.candidate(winner) else path
        models.save(spark, ctx.fit(chosen, ctx.rows("train"), progress), ctx.spec, path, chosen)
    return trials


def tune_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the leaderboard winner, refit it on all training rows and save it with its encoders."""
    return tuned_model(spark, data_dir, training_context(spark, data_dir))


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training log loss after each round of the unweighted boosted model, kept from its training.

    If that model was not trained, or not to its end, it is trained first.
    """
    ctx, cand = training_context(spark, data_dir), models.candidate("boosted_unweighted")
    return models.boosted_trees(cand, ctx.rows("train"), ctx.spec, ctx.counts, candidate_path(spark, data_dir, cand.name)).select("round", "loss")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, select, tune, refit, save, and report the saved model on the test split."""
    ctx = training_context(spark, data_dir)
    tuned_model(spark, data_dir, ctx)
    saved, _ = models.load(spark, model_path(spark, data_dir))
    test = models.probability(saved, ctx.rows("test"), (TRANSACTION_ID, LABEL))
    report = metrics.evaluate(test, LABEL, "fraud_probability", 0.5)
    write_report(report, new_output_path(spark, "model_metrics"))
    return report


def score_batch(
    spark: SparkSession,
    batch: DataFrame,
    history: DataFrame | None,
    fixes_map: dict,
    expected: list[str],
    path: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Gate, clean and deduplicate a landed batch, derive features with earlier history, and score it.

    ``history`` holds prepared earlier payments; they feed the trailing windows
    but are not scored. Raises ``MissingColumnsError`` for a batch that lacks
    dictionary columns and ``FileNotFoundError`` when no model is saved.
    """
    model, spec = models.load(spark, path)
    table = scoring_table(batch, history, fixes_map, expected, spec)
    return metrics.flag_predictions(models.probability(model, table, METADATA_COLUMNS), "fraud_probability", threshold)


def scoring_table(batch: DataFrame, history: DataFrame | None, fixes_map: dict, expected: list[str], spec: FeatureSpec) -> DataFrame:
    """Metadata and model features of every payment in a landed batch that passes the gate."""
    require_columns(batch, expected)
    new = prepare(batch.drop(LABEL), fixes_map).withColumn(LABEL, F.lit(None).cast("int")).withColumn("_new", F.lit(True))
    rows = new
    if history is not None:
        rows = new.unionByName(history.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    feats = derive_features(rows).where(F.col("_new"))
    return apply_feature_spec(feats, spec, keep=METADATA_COLUMNS)


def save_candidate(spark: SparkSession, data_dir: str, name: str, path: str | None = None) -> str:
    """Fit candidate ``name`` on all training rows and save it under ``path``, or as the model that scoring loads."""
    ctx = training_context(spark, data_dir)
    cand = models.candidate(name)
    return models.save(spark, ctx.fit(cand, ctx.rows("train")), ctx.spec, path or model_path(spark, data_dir), cand)


def feature_importance(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Importance of every feature of the saved model, or of the one under ``path``; raises if one is an identifier or the label."""
    model, spec = models.load(spark, path or model_path(spark, data_dir))
    barred = {LABEL, TIMESTAMP, *IDENTIFIERS, BATCH_FILE, LINE_NO, RECEIVED_AT}
    if leaked := sorted(barred & set(spec.features)):
        raise ValueError(f"the model uses {', '.join(leaked)}")
    return spark.createDataFrame(list(models.feature_importance(model, spec).items()), "feature string, importance double")


def score_transactions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Score the inbox batch with the saved model or the one under ``path``, windows over labelled history and the batch; written.

    Raises ``FileNotFoundError`` when no model was saved for these tables.
    """
    path = path or model_path(spark, data_dir)
    fx = fixes(spark, data_dir)
    history = prepare(raw_payments(spark, data_dir), fx)
    scored = score_batch(spark, inbox_payments(spark, data_dir), history, fx, expected_names(dictionary(spark, data_dir)), path)
    return write_stage(scored, new_output_path(spark, "scored"))


def align_to_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the inbox batch's feature names align to the trained list: kept, filled or dropped."""
    split = labelled_split(spark, data_dir)
    from txnscope.operators.encoding import category_vocabulary, vocabulary_dict

    vocab = vocabulary_dict(category_vocabulary(split.where(F.col("split") == "train"), list(CATEGORY_COLUMNS)))
    trained = list(NUMERIC_FEATURES) + [dummy_name(c, v) for c, levels in vocab.items() for v in levels]
    inbox = prepare(inbox_payments(spark, data_dir), fixes(spark, data_dir))
    levels = category_vocabulary(inbox, list(CATEGORY_COLUMNS)).collect()
    batch = list(NUMERIC_FEATURES) + [dummy_name(r["column_name"], r["value"]) for r in levels]
    return spark.createDataFrame(align_status(trained, batch), "column_name string, status string")

