"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, when

from gleanery.operators.joins import skew_safe_full_join, join_aggregated
from gleanery.operators.quality import ForeignKey
from gleanery.plans.registry import all_queries
from tests.awkward_tables import write_tables
from tests.support import final_plan


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def plan_of(spark, data_dir, configure):
    """Return a function that gets a query's final plan with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: final_plan(all_queries()[name].run(spark, data_dir))


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and lower the AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(30_000, numPartitions=4).withColumn("key", key)


@pytest.mark.parametrize(
    "query",
    [
        "orders_above_average",
        "customer_order_membership",
        "part_any_all",
        "customer_order_joins",
        "top_words",
        "keyword_sentiment_daily",
        "indicator_one_region_mean",
    ],
)
def test_plan_avoids_broadcast_cross_and_full_joins_and_python_udfs(plan_of, query):
    assert not re.search(
        "Broadcast|Cartesian|FullOuter|Python|Pandas|Arrow", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    ["community_comments_per_day", "community_activity_ratio", "sentiment_top_nouns"],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Window [")
        > 0
    )


def test_pages_are_filtered_and_pruned_at_scan_and_parsed_once(plan_of):
    plan = plan_of("post_page_comments")
    assert plan.count("MapInArrow") == 1
    assert "EqualTo(kind,post)" in plan and "EqualNullSafe(http_status,200)" in plan
    assert "classifier_reply" not in plan


@pytest.mark.parametrize(
    "query", ["taxi_trip_totals", "order_filter_report", "trip_correlation_matrix"]
)
def test_multiple_metrics_use_a_single_scan(plan_of, query):
    assert plan_of(query).count("FileScan") == 1


def test_classifier_reply_is_not_reparsed_per_comment(plan_of):
    plan = plan_of("thread_attach_sentiment")
    (explode_line,) = (line for line in plan.splitlines() if "posexplode" in line)
    assert "comment_labels" in explode_line and "variant" not in explode_line.lower()


def test_join_aggregated_uses_skew_join(skewed):
    assert "skew=true" in final_plan(
        join_aggregated(skewed, skewed.groupBy("key").count(), "key")
    )


def test_full_join_uses_skew_join(spark, skewed):
    parents_df = spark.range(-5, 500).toDF("parent")
    assert "skew=true" in final_plan(
        skew_safe_full_join(parents_df, "parent", skewed, "key")
    )


def test_orphan_detection_uses_skew_join_for_hot_missing_key(spark, skewed):
    foreign_key = ForeignKey(skewed, "key", spark.range(500), "id")
    assert "skew=true" in final_plan(foreign_key.orphans())
