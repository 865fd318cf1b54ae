import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillecho.folders import materialize
from tillecho.functions.dates import SECONDS_PER_DAY
from tillecho.functions.stats import pearson
from tillecho.operators import joins
from tillecho.operators.chains import find_chain_roots
from tillecho.operators.frequent import frequent_values
from tillecho.operators.gaps import find_missing_ranges
from tillecho.operators.joins import lookup_join
from tillecho.operators.periods import overlaps, covering_periods
from tillecho.operators.ranking import exact_percentiles, value_counts
from tillecho.session import setting

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffle"])
def either_join(spark, request):
    with setting(spark, BROADCAST_THRESHOLD_KEY, request.param):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN id END AS k"
    return materialize(spark.range(30_000).selectExpr("id", key_expr))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, either_join, how):
    lookup_df = spark.range(1, 20_000, 2).selectExpr("id AS k", "-id AS found")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["k"], how), skewed.join(lookup_df, "k", how)
    )


def test_lookup_join_balances_hot_and_null_keys_across_partitions(spark, skewed):
    with setting(spark, BROADCAST_THRESHOLD_KEY, -1), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = lookup_join(
            skewed, spark.range(30_000).selectExpr("id AS k", "-id AS found"), ["k"]
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.2 * 30_000 / 8


def test_lookup_join_balances_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(30_000, numPartitions=64).selectExpr(
        "IF(id % 3 = 0, 7, id) AS k"
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, -1), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = lookup_join(
            duplicates_df,
            spark.range(30_000).selectExpr("id AS k", "-id AS found"),
            ["k"],
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1.5 * 30_000 / 8


def test_periods_cover_all_rows_and_exclude_largest_gaps(spark):
    days = [-4000, 0, 1, 3, 50, 51, 900]
    df = spark.createDataFrame(
        [(day * SECONDS_PER_DAY + 7,) for day in days], "second long"
    )
    periods = covering_periods(df, F.col("second"), margin=60, max_periods=3)
    covered_days = [(-4000, -4000), (0, 51), (900, 900)]
    assert periods == [
        (first * SECONDS_PER_DAY - 60, (last + 1) * SECONDS_PER_DAY + 60)
        for first, last in covered_days
    ]
    assert df.filter(
        overlaps(F.col("second"), F.col("second"), periods)
    ).count() == len(days)
    assert covering_periods(df.limit(0), F.col("second"), margin=60) == []


def test_chain_roots_match_sequential_traversal(spark, either_join):
    rng = random.Random(3)
    ids = rng.sample(range(10**6), 3000)
    parents = {ids[0]: None, **dict(zip(ids[1:1100], ids))}
    parents |= {node: ids[500] for node in ids[1100:2100]}
    parents |= {
        node: rng.choice([None, -1, *rng.sample(ids, 8)]) for node in ids[2100:2900]
    }
    parents |= dict(pairwise([*ids[2900:2999], ids[2950]])) | {ids[2999]: ids[2999]}

    def find_root(node):
        for hops in range(len(parents)):
            if parents[node] not in parents:
                return node, -node, hops
            node = parents[node]
        return None, None, None

    nodes_df = spark.createDataFrame(
        [(node, parent, -node) for node, parent in parents.items()],
        "id long, up long, x long",
    )
    roots_df = find_chain_roots(nodes_df, "id", "up", carry=["x"]).select(
        "id", F.col("end.id").alias("end"), "end.x", "hops"
    )
    assert_same_rows(roots_df, [(node, *find_root(node)) for node in parents])


def test_salts_root_that_becomes_hot_key_in_second_iteration(spark, monkeypatch):
    detected, original_hot_keys = [], joins.hot_keys
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda *args: detected.append(original_hot_keys(*args)) or detected[-1],
    )
    nodes_df = spark.range(2000).withColumn(
        "up", F.expr("CASE WHEN id > 50 THEN id % 50 + 1 WHEN id > 0 THEN 0 END")
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, -1):
        assert (
            find_chain_roots(nodes_df, "id", "up").filter("end.id = 0").count() == 2000
        )
    assert not detected[0] and max(detected[1].values()) > 0.9


def test_finds_missing_ranges_across_block_boundaries(spark):
    rng = random.Random(5)
    powers = [sign * 2**bits for sign in (1, -1) for bits in (0, 16, 17, 32, 48, 62)]
    boundaries = [power + offset for power in powers for offset in (-2, -1, 0, 1, 3)]
    numbers = sorted(
        {
            -(2**63),
            2**63 - 1,
            *rng.sample(boundaries, 45),
            *rng.sample(range(65_000, 66_000), 700),
        }
    )
    gaps_df = find_missing_ranges(
        spark.createDataFrame([(number,) for number in numbers], "n long"), "n"
    )
    assert_same_rows(
        gaps_df,
        [(low + 1, high - 1) for low, high in pairwise(numbers) if high - low > 1],
    )


def test_exact_percentiles_match_nearest_rank_reference(spark):
    rng = random.Random(9)
    groups = {
        "wide": [rng.randrange(-(10**7), 10**7) for _ in range(2000)],
        "ties": rng.choices([-1, 0, 16_383, 16_384], k=100),
        "even": list(range(20)),
        "one": [5],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    counts_df = value_counts(spark.createDataFrame(rows, "k string, v long"), "k", "v")
    assert_same_rows(
        exact_percentiles(counts_df, "k", "v", percentiles),
        [
            (
                key,
                *[
                    sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                    for percentile in percentiles.values()
                ],
            )
            for key, values in groups.items()
        ],
    )


def test_frequent_values_when_sketch_exceeds_capacity(spark):
    df = spark.range(300_000, numPartitions=300).selectExpr(
        "IF(id % 2 = 0, id, -floor(sqrt(id % 1000))) AS v"
    )
    exact_counts = Counter(row.v for row in df.collect())
    estimates = {row.v: row for row in frequent_values(df, "v", 0.015).collect()}
    tolerance = 0.005 * 300_000
    assert {
        value for value, n in exact_counts.items() if n >= 4 * tolerance
    } <= estimates.keys()
    assert all(
        abs(row.approx_count - exact_counts[value]) <= tolerance
        for value, row in estimates.items()
    )
    assert {row.n_total for row in estimates.values()} == {300_000}


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([], None),
        ([(1, 2.0)], None),
        ([(1, 0.1 + 0.2), (2, 0.3), (5, 0.3)], None),
        ([(1, 0.3), (2, 0.2), (3, 0.1)], -1.0),
    ],
    ids=["no rows", "one row", "constant", "straight line"],
)
def test_pearson_is_null_where_undefined(spark, pairs, expected):
    assert_same_rows(
        spark.createDataFrame(pairs, "x long, y double").agg(pearson("x", "y")),
        [(expected,)],
    )
