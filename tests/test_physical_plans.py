"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from tillecho.feeds import SALES, TWEETS
from tillecho.operators.facts import build_sales_facts, tweet_facts
from tillecho.operators.frames import target_partition_count
from tillecho.operators.messages import decode
from tillecho.plans import available_plans
from tillecho.session import setting
from tillecho.sinks.lake import KeyedTable
from tillecho.sinks.loads import Load
from tillecho.sources.tables import Tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_job_plan(spark, data_dir, job_name):
    return plan(available_plans()[job_name](spark, data_dir))


def test_fact_loads_parse_json_once_without_shuffles_or_python_udfs(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    for facts_df in (
        build_sales_facts(
            decode(tables.read("order_messages"), SALES), tables.first_names
        ),
        tweet_facts(
            decode(tables.read("tweet_messages"), TWEETS), tables.scorer, tables.tagger
        ),
    ):
        assert not re.search(r"\bExchange|Python", plan(facts_df))
        assert plan(facts_df).count("from_json(") == 1


def test_tiny_and_large_inputs_are_not_repartitioned(spark):
    assert target_partition_count(spark.range(10)) is None
    assert target_partition_count(spark.range(10**11)) is None


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    physical_plan = get_job_plan(spark, sample_dir, "revenue_vs_complaints")
    assert "EqualTo(inbound,true)" in physical_plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", physical_plan)) == {
        "order_date:string,sales:decimal(18,4)",
        "inbound:boolean,created_at:string,text:string",
    }


@pytest.mark.parametrize("name", ["top_customers_by_state"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_job_plan(spark, sample_dir, name)
    )


@pytest.mark.parametrize(
    "name", ["brand_product_corr_matrix", "lagged_complaint_revenue_corr"]
)
def test_pairwise_reports_use_only_equi_joins(spark, sample_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_job_plan(spark, sample_dir, name)
    )


def test_key_filter_is_pushed_down_to_keyed_table_scan(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["id"])
    for batch_id in range(3):
        table.write(spark.range(10), Load("test", batch_id))
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        assert re.search(
            r"PushedFilters: \[.*GreaterThan\(id,7\)",
            plan(table.read(spark).filter("id > 7")),
        )
