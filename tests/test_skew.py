"""Tests for joins and running sums on skewed keys, and the scratch tables they use."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from stagelake.operators import skew
from stagelake.operators.execution import setting
from stagelake.sources.scratch import Workspace
from tests.helpers import collect_row_counts


def create_skewed_df(spark):
    return spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 100) AS key", "id % 7 AS value"
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS", 5)
    skewed_df = create_skewed_df(spark)
    counts_df = skewed_df.groupBy("key").count().filter("key != 7")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = skew.salted_join_groups(
            skewed_df, counts_df, ["key"], "count", ["id"]
        )
        assert collect_row_counts(joined_df) == collect_row_counts(
            skewed_df.join(counts_df, "key")
        )
        assert (
            max(collect_row_counts(joined_df.select(spark_partition_id())).values())
            < 2200
        )


def test_hierarchical_running_sum_matches_single_window(spark):
    skewed_df = create_skewed_df(spark).withColumns(
        {"thousand": expr("id div 1000"), "ten": expr("id div 10")}
    )
    expected_sum = F.sum("value").over(Window.partitionBy("key").orderBy("id")) - col(
        "value"
    )
    result_df = skew.with_exclusive_running_sum(
        skewed_df, "before", "value", ["key"], ["thousand", "ten", "id"]
    )
    assert collect_row_counts(result_df, "id", "before") == collect_row_counts(
        skewed_df.select("id", expected_sum)
    )


def test_workspace_deletes_intermediate_data_and_keeps_results(spark):
    with Workspace(spark) as workspace:
        intermediate_df = workspace.store(spark.range(5), "step")
        result_df = workspace.keep(intermediate_df, "result")
    assert not any(
        os.path.exists(urlparse(file).path) for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 5
