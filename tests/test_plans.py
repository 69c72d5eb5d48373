"""Tests for the query plan optimizations that jobs rely on for large tables and skewed keys."""

import re

from estateflow.operators.joins import skew_safe_join
from estateflow.operators.numbers import with_numeric_columns
from estateflow.operators.ordering import top_per_group
from estateflow.plans.ingest.pages import extract_cards
from estateflow.plans.market.prices import district_monthly_prices
from estateflow.sources.tables import read_table
from tests.support import get_executed_plan, settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def create_skewed_df(spark):
    """Create a DataFrame in which a third of the rows share one key."""
    return spark.range(0, 30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


def get_final_plan(df):
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def test_skewed_partition_is_split_when_joining_back_aggregate(spark):
    df = create_skewed_df(spark)
    with settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"], "left")
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key", "count").agg({"text": "max"})
        )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_final_plan(top_per_group(create_skewed_df(spark), ["key"], ["text"], 5))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_documents_are_parsed_once_and_never_shuffled(spark, awkward_dir, tmp_path):
    read_table(spark, awkward_dir, "page_snapshots").repartition(8).write.parquet(
        f"{tmp_path}/page_snapshots.parquet"
    )
    plan = get_final_plan(extract_cards(spark, str(tmp_path)))
    assert (
        plan.count("MapInArrow") == 1 and "Exchange" not in plan.split("MapInArrow")[1]
    )


def test_numeric_filter_parses_once_and_prunes_unused_columns(spark, awkward_dir):
    parsed_df = with_numeric_columns(
        read_table(spark, awkward_dir, "listings"), "unit_price"
    )
    plan = get_final_plan(parsed_df.filter("unit_price > 0").select("unit_price"))
    assert "ReadSchema: struct<price:string,area:string>" in plan
    assert plan.count("regexp_replace(coalesce(price#") == 1


def test_quantiles_scan_their_input_once(spark, awkward_dir):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(district_monthly_prices(spark, awkward_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*price", plan)) == 1
