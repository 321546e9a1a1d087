"""Tests for order statistics, ranks, running totals and lookup joins against plain Python reference results."""

import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from dealsieve.operators import quantiles
from dealsieve.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from dealsieve.operators.ordering import (
    with_row_number,
    with_running_totals,
    get_top_k_per_group,
)
from dealsieve.operators.quantiles import (
    Median,
    compute_column_medians,
    compute_order_statistics,
)
from dealsieve.session import create_local_dataframe


def assert_order_statistics(spark, keys, schema, ranks):
    df = create_local_dataframe(
        spark, [("only", *key) for key in keys], f"series string, {schema}"
    )
    sizes, buckets = compute_order_statistics(
        df, "series", df.columns[1:], lambda _: {"only": ranks}
    )
    sorted_keys = sorted(keys)
    assert sizes == {"only": len(keys)}
    for rank, bucket in zip(ranks, buckets["only"], strict=True):
        key = sorted_keys[rank - 1]
        assert (bucket.low, bucket.n_below, bucket.n_rows) == (
            key,
            bisect_left(sorted_keys, key),
            sorted_keys.count(key),
        )


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40
    )
)
def test_order_statistics_are_exact_for_all_ranks_of_finite_doubles(spark, values):
    assert_order_statistics(
        spark, [(value,) for value in values], "value double", range(1, len(values) + 1)
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.lognormvariate(0, 1),
        lambda rng: 1e9 + rng.random() * 1e-4,
        lambda rng: rng.choice([0.5, 0.5, -rng.random()]),
        lambda rng: 1 + 2.0 ** -rng.randrange(53),
        lambda rng: rng.randrange(500) * 5e-324,
    ],
)
def test_order_statistics_converge_on_clustered_values_over_multiple_passes(
    spark, monkeypatch, draw
):
    monkeypatch.setattr(quantiles, "FAN_OUT", 8)
    rng = random.Random(3)
    assert_order_statistics(
        spark, [(draw(rng),) for _ in range(5000)], "value double", [1, 777, 2500, 5000]
    )


def test_secondary_key_breaks_ties_across_full_bigint_range(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "FAN_OUT", 8)
    ids = [*range(-(2**63), -(2**63) + 50), *range(-25, 25), *range(2**63 - 50, 2**63)]
    keys = [(timestamp, row_id) for timestamp in (2**62, 2**62 + 1) for row_id in ids]
    assert_order_statistics(
        spark, keys, "moment bigint, id bigint", [1, 30, 75, 150, 151, 299]
    )


def test_medians_interpolate_without_overflow_and_ignore_null_and_non_finite_values(
    spark,
):
    rows = [
        (1, float("nan"), 1.6e308),
        (2, None, 1.7e308),
        (4, float("inf"), None),
        (10, None, None),
    ]
    medians = compute_column_medians(
        create_local_dataframe(spark, rows, "a int, b double, c double"),
        ["a", "b", "c"],
    )
    assert medians == {
        "a": Median(4, 3.0),
        "b": Median(0, None),
        "c": Median(2, pytest.approx(1.65e308)),
    }


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (id, group, amount) rows where a hot key and the null key each account for about a third of the data."""
    rng = random.Random(5)
    return [
        (i, rng.choice(["hot", None, f"g{i % 40}"]), rng.randrange(5))
        for i in range(3000)
    ]


def group_rows(rows):
    groups = {}
    for row in sorted(rows, key=lambda row: (-row[2], row[0])):
        groups.setdefault(row[1], []).append(row)
    return groups.values()


def test_ranks_and_running_totals_continue_across_range_partitions(spark, skewed_rows):
    df = create_local_dataframe(spark, skewed_rows, "id int, name string, amount int")
    order_by = [desc("amount"), "id"]
    ranks = {
        row.id: (row.rank, row.group_size)
        for row in with_row_number(df, ["name"], order_by, "rank").collect()
    }
    totals = with_running_totals(df, ["name"], order_by, ["amount"]).collect()
    totals = {row.id: (row.amount_upto, row.amount_total) for row in totals}

    assert len(ranks) == len(totals) == len(skewed_rows)
    for group in group_rows(skewed_rows):
        running_totals = list(accumulate(amount for *_, amount in group))
        assert [ranks[row[0]] for row in group] == [
            (rank + 1, len(group)) for rank in range(len(group))
        ]
        assert [totals[row[0]] for row in group] == [
            (subtotal, running_totals[-1]) for subtotal in running_totals
        ]


@pytest.mark.parametrize("group_limit", [1000, 10])
def test_top_k_is_correct_below_and_above_window_group_limit(
    spark, setting, skewed_rows, group_limit
):
    setting("spark.sql.optimizer.windowGroupLimitThreshold", group_limit)
    df = create_local_dataframe(spark, skewed_rows, "id int, name string, amount int")
    actual = (
        get_top_k_per_group(df, ["name"], [desc("amount"), "id"], 30)
        .select("id", "rank")
        .collect()
    )
    assert dict(actual) == {
        row[0]: rank
        for group in group_rows(skewed_rows)
        for rank, row in enumerate(group[:30], 1)
    }


def test_large_lookup_join_distributes_hot_and_null_keys_across_partitions(
    spark, setting, skewed_rows
):
    setting(BROADCAST_LIMIT_SETTING, 10)
    lookup = Lookup.of(
        create_local_dataframe(
            spark, [("hot", 1), ("g3", 2), ("absent", 3)], "name string, code int"
        )
    )
    df = create_local_dataframe(spark, skewed_rows, "id int, name string, amount int")
    joined = (
        lookup.attach(df, "name").withColumn("task", spark_partition_id()).collect()
    )

    assert not lookup.is_small
    codes = {"hot": 1, "g3": 2}
    assert sorted((row.id, row.code) for row in joined) == [
        (i, codes.get(name)) for i, name, _ in skewed_rows
    ]
    for name in ("hot", None):
        rows_per_partition = Counter(row.task for row in joined if row.name == name)
        assert max(rows_per_partition.values()) < 0.4 * rows_per_partition.total()
