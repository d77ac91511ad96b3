"""Tests for joins and running totals on skewed keys."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.joins import (
    BROADCAST_ROWS_SETTING,
    LookupTable,
    IterativeJoin,
)
from ledgerspark.operators.running import with_running_totals, with_predecessor
from ledgerspark.schema import MONEY
from tests.support import assert_same_rows, make_df, collect_sorted_rows, settings

NUM_ROWS = 60_000
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half of the rows are duplicates with key 0."""
    return spark.range(NUM_ROWS, numPartitions=48).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key"
    )


@pytest.fixture
def names(spark):
    return spark.range(900).selectExpr("id AS key", "id * 10 AS name")


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(facts, names, no_broadcasts, how):
    joined_df = LookupTable(names, ["key"], 900).attach(facts, how)
    assert_same_rows(joined_df.collect(), facts.join(names, "key", how).collect())


def test_salted_join_spreads_hot_key_across_partitions(
    spark, facts, names, no_broadcasts
):
    with settings(spark, MANY_PARTITIONS_CONF):
        assert get_max_partition_fraction(facts.join(names, "key")) > 0.5
        assert (
            get_max_partition_fraction(LookupTable(names, ["key"], 900).attach(facts))
            < 0.2
        )


def test_lookup_table_is_broadcast_only_within_row_limit(spark, names):
    with settings(spark, {BROADCAST_ROWS_SETTING: "900"}):
        assert LookupTable(names, ["key"], max_rows=900).is_small
        assert not LookupTable(names, ["key"], max_rows=901).is_small
        assert LookupTable.bounded(names, ["key"], max_rows=10**9).is_small
        assert not LookupTable.bounded(
            names.union(names), ["key"], max_rows=10**9
        ).is_small


def test_iterative_join_does_not_reshuffle_cached_side(facts, names, no_broadcasts):
    with IterativeJoin(facts, ["key"]) as iterative_join:
        for step_df in (names, names.filter("key < 5")):
            joined_df = iterative_join.join(step_df, 900)
            assert_same_rows(joined_df.collect(), facts.join(step_df, "key").collect())
            plan = joined_df._jdf.queryExecution().executedPlan().toString()
            plan_above_cache_scan = plan.partition("InMemoryTableScan")[0]
            assert (
                "SortMergeJoin" in plan_above_cache_scan
                and "Exchange" not in plan_above_cache_scan
            )


def test_running_totals_across_partitions(spark):
    rng = Random(3)
    rows = [
        (rng.choice([7, 7, rng.randrange(30)]), rng.choice([1, 1, 1, 2, 3, None]))
        for _ in range(3000)
    ]
    counts = Counter()
    totals = Counter()
    expected = []
    for group, amount in sorted(rows, key=lambda row: (row[0], row[1] is None, row[1])):
        counts[group] += 1
        totals[group] += amount or 0
        expected.append((group, counts[group], amount, Decimal(totals[group])))

    input_df = make_df(spark, {"grp": "bigint", "amount": MONEY}, rows).repartition(12)
    with settings(spark, MANY_PARTITIONS_CONF):
        result_df = with_running_totals(
            input_df, "grp", ["amount"], "coalesce(amount, 0)"
        )
        assert (
            collect_sorted_rows(result_df, "grp", "row_no", "amount", "running_total")
            == expected
        )
        assert get_max_partition_fraction(result_df.filter("row_no > 0")) < 0.15


def test_predecessors_across_blocks(spark):
    rng = Random(8)
    rows = [(rng.randrange(3), serial) for serial in rng.sample(range(-300, 300), 150)]
    expected = [
        (
            group,
            serial,
            max((s for g, s in rows if g == group and s < serial), default=None),
        )
        for group, serial in sorted(rows)
    ]
    input_df = make_df(spark, {"grp": "bigint", "serial": "bigint"}, rows)
    assert (
        collect_sorted_rows(
            with_predecessor(input_df, ["grp"], "serial", "before", block_bits=4)
        )
        == expected
    )


def test_iterative_join_steps_share_broadcast_limit(spark, facts, names):
    broadcast_row_count = 0
    with settings(spark, {BROADCAST_ROWS_SETTING: "1000"}), IterativeJoin(
        facts, ["key"]
    ) as iterative_join:
        for row_count in (5, 900, 900, 900, 5):
            joined_df = iterative_join.join(
                names.filter(f"key < {row_count}"), row_count
            )
            if (
                "SortMergeJoin"
                not in joined_df._jdf.queryExecution().executedPlan().toString()
            ):
                broadcast_row_count += row_count
    assert 0 < broadcast_row_count <= 1000
