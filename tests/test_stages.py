"""Stage tables and saved models: reused when complete, never replaced."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from txnscope.operators import models
from txnscope.operators.feature_table import FeatureSpec
from txnscope.sources.sinks import input_fingerprint, new_output_path, reuse_or_write, write_stage


def test_a_stage_is_built_once_and_read_again(spark):
    builds = []

    def build():
        builds.append(1)
        return spark.range(3)

    first = reuse_or_write(spark, "three", "key", build).count()
    again = reuse_or_write(spark, "three", "key", build).count()
    assert (first, again, len(builds)) == (3, 3, 1)


def test_a_stage_that_failed_is_built_anew(spark):
    def broken():
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        reuse_or_write(spark, "broken", "key", broken)
    assert reuse_or_write(spark, "broken", "key", lambda: spark.range(2)).count() == 2


def test_new_contents_under_the_same_name_give_a_new_key(spark):
    path = new_output_path(spark, "landed")
    spark.range(3).write.parquet(path)
    before = input_fingerprint(spark, [path])
    assert input_fingerprint(spark, [path]) == before
    spark.range(4).write.mode("overwrite").parquet(path)
    assert input_fingerprint(spark, [path]) != before


def test_an_existing_table_is_not_replaced(spark):
    path = new_output_path(spark, "kept")
    write_stage(spark.range(3), path)
    with pytest.raises(AnalysisException):
        write_stage(spark.range(4), path)
    assert spark.read.parquet(path).count() == 3


def test_the_newest_model_is_loaded(spark):
    path = new_output_path(spark, "models")
    with pytest.raises(FileNotFoundError):
        models.load(spark, path)
    for column in ("a", "b"):
        model = PipelineModel([VectorAssembler(inputCols=[column], outputCol="features")])
        models.save(spark, model, FeatureSpec(numeric=[column], vocabulary={}, fills={}), path)
    model, spec = models.load(spark, path)
    assert (spec.numeric, model.stages[0].getInputCols()) == (["b"], ["b"])
