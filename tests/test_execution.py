"""Tests for scratch tables, size-aware lookup joins and concurrent steps."""

import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import get_physical_plan, rows
from trafficlens import execution
from trafficlens.filesystem import Location


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (path,) = execution.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_cleans_up_tables_from_other_threads(spark, tmp_path):
    with execution.scratch_scope(Location(spark, str(tmp_path)), "batch"):
        (materialized_df,) = execution.run_concurrently(
            spark, lambda: execution.materialize(spark.range(1))
        )
        assert str(tmp_path) in materialized_df.inputFiles()[0]
    assert not list(tmp_path.iterdir())


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.create_scratch_folder(spark, "test")


def test_lookup_above_broadcast_limit_uses_skew_join(spark, settings):
    settings(
        {
            execution.BROADCAST_LIMIT_SETTING: 1000,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS load"
    )
    joined_df = skewed_df.join(
        execution.prepare_lookup_table(spark.range(500).toDF("key")), "key"
    )
    assert len(joined_df.collect()) == 60_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_returns_metrics_for_empty_dataframe(spark):
    empty_df = (
        spark.range(9)
        .groupBy("id")
        .count()
        .where("count > 1")
        .join(spark.range(9), "id")
    )
    materialized_df, metrics = execution.materialize_with_metrics(
        empty_df, rows=count("*"), top=F.max("id")
    )
    assert (rows(materialized_df), metrics) == ([], {"rows": 0, "top": None})


def test_steps_run_concurrently_and_finish_before_error_is_raised(spark):
    barrier = threading.Barrier(2, timeout=30)
    completed = []
    assert sorted(execution.run_concurrently(spark, barrier.wait, barrier.wait)) == [
        0,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]


def test_existing_session_settings_take_precedence(spark, settings):
    settings({"test.chosen": "theirs"})
    with execution.session_settings(
        spark, {"test.chosen": "ours", "test.open": "ours"}
    ):
        assert (spark.conf.get("test.chosen"), spark.conf.get("test.open")) == (
            "theirs",
            "ours",
        )
    assert (spark.conf.get("test.chosen"), spark.conf.get("test.open", None)) == (
        "theirs",
        None,
    )
