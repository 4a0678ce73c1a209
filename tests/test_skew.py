"""Tests that skew-aware operators spread hot keys across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, spark_partition_id, struct

from docloom.operators.joins import join_on, salted_join, tiled_join
from docloom.operators.merge import KeepPolicy, select_rows_to_insert, resolve_keys
from docloom.operators.sequences import (
    SkewAwareWindow,
    max_before,
    min_after,
    sum_before,
)
from docloom.operators.skew import find_hot_keys
from docloom.runtime.session import changed_settings
from tests.support import rows

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_skewed_df(spark, num_rows):
    """Return a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0L WHEN id % 6 <> 1 THEN id % 997 END AS key"
    return spark.range(num_rows).selectExpr("id", key_expr)


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_detects_only_skewed_keys(spark):
    assert len(find_hot_keys(create_skewed_df(spark, 200_000), ["key"]).pieces) == 2
    assert not find_hot_keys(create_skewed_df(spark, 200_000), ["id"])
    assert not find_hot_keys(create_skewed_df(spark, 0), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [(), ("key",)])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, nulls_match):
    left_df = create_skewed_df(spark, 200)
    right_df = create_skewed_df(spark, 9).withColumnRenamed("id", "other")
    salted_df = salted_join(left_df, right_df, ["key"], how, nulls_match)
    assert rows(salted_df) == rows(
        join_on(left_df, right_df, ["key"], how, nulls_match)
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark, as_if_large):
    left_df = create_skewed_df(spark, 200)
    with pytest.raises(ValueError):
        salted_join(left_df, left_df, ["key"], "full")
    with pytest.raises(TypeError):
        salted_join(left_df, left_df.selectExpr("int(key) AS key"), ["key"])


def test_salted_join_spreads_hot_keys_across_partitions(spark):
    left_df = create_skewed_df(spark, 300_000)
    right_df = spark.range(997).toDF("key")
    with changed_settings(spark, MANY_PARTITIONS_CONF):
        assert (
            get_max_partition_fraction(join_on(left_df, right_df, ["key"], "left"))
            > 0.33
        )
        assert (
            get_max_partition_fraction(salted_join(left_df, right_df, ["key"], "left"))
            < 0.1
        )


def test_tiled_join_spreads_single_key_output_across_partitions(spark):
    left_df = spark.range(600).selectExpr("id", "id div 600 AS key")
    pairs_df = tiled_join(
        left_df, left_df.withColumnRenamed("id", "other"), ["key"], tile_rows=20
    )
    assert pairs_df.distinct().count() == pairs_df.count() == 600 * 600
    assert get_max_partition_fraction(pairs_df) < 0.5


def test_tiled_join_handles_many_hot_keys(spark):
    left_df = spark.range(1500 * 12).selectExpr("id", "id div 12 AS key")
    with changed_settings(spark, MANY_PARTITIONS_CONF):
        pairs_df = tiled_join(
            left_df, left_df.withColumnRenamed("id", "other"), ["key"], tile_rows=1
        )
        counts_df = pairs_df.groupBy("key", spark_partition_id()).count()
        total_count, max_count = counts_df.agg(F.sum("count"), F.max("count")).first()
    assert total_count == 1500 * 12 * 12 and max_count < 12 * 12


@pytest.mark.parametrize(
    "keep", [KeepPolicy.FIRST_BATCH, KeepPolicy.FIRST_BATCH_DISTINCT]
)
def test_first_batch_policies_spread_hot_keys_across_partitions(spark, keep):
    source_df = create_skewed_df(spark, 300_000).withColumn(
        "batch", expr("if(id % 100 = 99, 2, 1)")
    )
    with changed_settings(spark, MANY_PARTITIONS_CONF):
        inserts_df = select_rows_to_insert(
            source_df, spark.range(5, 6).toDF("key"), ["key"], ["batch"], keep
        )
        assert get_max_partition_fraction(inserts_df) < 0.1
        assert (
            inserts_df.count()
            == source_df.filter("batch = 1 AND NOT key <=> 5").count()
        )


def test_resolve_keys_spreads_duplicate_lookup_keys_across_partitions(spark):
    source_df = create_skewed_df(spark, 3)
    lookup_df = create_skewed_df(spark, 300_000).withColumnRenamed("id", "found")
    with changed_settings(spark, MANY_PARTITIONS_CONF):
        resolved_df = resolve_keys(source_df, lookup_df, "key", "found")
        assert get_max_partition_fraction(resolved_df) < 0.25
        assert rows(resolved_df) == rows(source_df.join(lookup_df, "key", "left"))


def test_skew_aware_window_matches_native_window_functions(spark, as_if_large):
    columns = ("key % 20 AS key", "nullif(id * id, 0) AS at", "nullif(id % 7, 3) AS v")
    events_df = create_skewed_df(spark, 900).dropna().selectExpr(*columns)
    value = col("v")
    annotated_df = SkewAwareWindow(events_df, ["key"], "at").annotate(
        events_df,
        high=max_before(struct("at", "v")),
        low=min_after(value),
        total=sum_before(value),
    )
    key_window = Window.partitionBy("key").orderBy("at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events_df.select(
        "*",
        lag(struct("at", "v")).over(key_window).alias("high"),
        F.min(value)
        .over(key_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("low"),
        F.sum(value).over(preceding_window).alias("total"),
    )
    assert rows(annotated_df) == rows(expected_df)


def test_skew_aware_window_spreads_hot_keys_across_partitions(spark):
    events_df = create_skewed_df(spark, 300_000).dropna()
    with changed_settings(spark, MANY_PARTITIONS_CONF):
        annotated_df = SkewAwareWindow(events_df, ["key"], "id").annotate(
            events_df, last=max_before(col("id"))
        )
        assert get_max_partition_fraction(annotated_df.filter("last IS NOT NULL")) < 0.1
