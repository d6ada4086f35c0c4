from math import inf, nan

import pytest

from fitloom.operators.joins import common_keys, group_means, join_lookup
from fitloom.runtime import create_parameter_table
from tests.support.compare import assert_same_rows
from tests.support.spark import get_query_plan, settings


@pytest.fixture
def facts(spark):
    return spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 100 END AS key", "id AS value"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(50).selectExpr("int(id) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_builtin_join(facts, lookup, how, either_size):
    expected = facts.toDF("key", "value_x").join(
        lookup.toDF("key", "value_y"), "key", how
    )
    assert_same_rows(join_lookup(facts, lookup, ["key"], how), expected)


def test_large_lookup_is_broadcast_only_for_hot_keys(spark, facts, lookup, as_if_large):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_query_plan(join_lookup(facts, lookup, ["key"]))
    assert plan.count("SortMergeJoin") == plan.count("BroadcastExchange") == 1
    assert "xxhash64" in plan.split("BroadcastExchange")[1]


def test_group_means_ignore_nulls_and_non_finite_values(spark):
    rows = [(1, 1.0, nan), (1, 2.0, None), (1, inf, None), (None, 5.0, 5.0)]
    means = group_means(
        create_parameter_table(spark, rows, "key int, a double, b double"),
        ["key"],
        ["a", "b"],
        n="count(*)",
    )
    assert means.collect() == [(1, 3, 1.5, None)]


def test_common_keys_ignore_nulls_and_duplicates(spark):
    dfs = [
        create_parameter_table(spark, zip(keys), "key int")
        for keys in ([1, 2, 2, None], [2, 1, None], [2, 3, None])
    ]
    assert common_keys(dfs, ["key"]).collect() == [(2,)]
