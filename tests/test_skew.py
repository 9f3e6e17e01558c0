"""Test the skew-resistant window and join operators on data with one hot key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, row_number

from starsift.operators import skew
from starsift.scratch import checkpoint
from tests.helpers import get_executed_plan, collect_rows


@pytest.fixture
def events(spark, many_partitions):
    """Return events where one key has half the rows and a run of nulls longer than a partition."""
    return spark.range(2000).selectExpr(
        "IF(id % 2 = 0, 'hot', concat('key', id % 37)) AS key",
        "id DIV 500 AS at",
        "id",
        "IF(id % 3 = 0 AND id NOT BETWEEN 300 AND 1700, id % 11, NULL) AS value",
    )


def make_unsalted_window():
    return Window.partitionBy("key").orderBy("at", "id")


def test_row_numbers_continue_across_partitions(events):
    actual_df = skew.with_row_number(events, ["key"], ["at", "id"], "place")
    assert collect_rows(actual_df) == collect_rows(
        events.withColumn("place", row_number().over(make_unsalted_window()))
    )


def test_running_totals_continue_across_partitions(events):
    actual_df = skew.with_running_total(
        events, ["key"], ["at", "id"], col("id"), "total"
    )
    assert collect_rows(actual_df) == collect_rows(
        events.withColumn("total", F.sum("id").over(make_unsalted_window()))
    )


def test_previous_and_next_values_are_found_across_partitions(events):
    args = (events, ["key"], ["at", "id"], col("value"), "found")
    previous_value = last("value", True).over(
        make_unsalted_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    next_value = first("value", True).over(
        make_unsalted_window().rowsBetween(1, Window.unboundedFollowing)
    )
    assert collect_rows(skew.with_previous(*args)) == collect_rows(
        events.withColumn("found", previous_value)
    )
    assert collect_rows(skew.with_next(*args)) == collect_rows(
        events.withColumn("found", next_value)
    )


@pytest.mark.parametrize("k", [3, 5000])
def test_top_k_applies_partial_limit_before_shuffle(events, k):
    plan = get_executed_plan(
        skew.top_k_per_group(checkpoint(events), ["key"], ["id"], k)
    )
    assert plan.index("Exchange") < plan.index(f"row_number(), {k}, Partial")


@pytest.mark.parametrize("max_bytes", [1, 300, 100_000])
def test_look_up_by_weight_matches_left_join(events, max_bytes):
    lookup_df = events.groupBy("key").count().filter("key <> 'key1'")
    actual_df = skew.look_up_by_weight(events, lookup_df, ["key"], "count", max_bytes)
    assert collect_rows(actual_df) == collect_rows(
        events.join(lookup_df, "key", "left")
    )


def test_join_lookup_allows_aqe_skew_join_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 4 > 0, 0, id % 997) AS key", "id"
    )
    joined_df = skew.join_lookup(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
    )
