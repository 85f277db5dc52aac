"""Test that skew-aware operators match reference results and spread rows across partitions."""

from __future__ import annotations

import statistics
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from feedmart.operators.components import connected_components
from feedmart.operators.effects import adjusted_effects
from feedmart.operators.joins import fits_broadcast, join_lookup
from feedmart.operators.ordered import with_previous, with_running_totals
from feedmart.operators.quantiles import histogram, median, percentile
from feedmart.session import temporary_settings
from feedmart.workspace import materialize
from tests.comparing import collect_rows
from tests.rows import make_df


def largest_task_share(df) -> float:
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with temporary_settings(df.sparkSession, no_coalesce_settings):
        partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(crowded, how):
    keys = ["hot"] * 60 + ["unlisted"] * 20 + [None] * 20 + ["a", "b"]
    df = make_df(
        crowded, Random(0).sample(list(enumerate(keys)), len(keys)), "n int, key string"
    )
    lookup_df = make_df(
        crowded, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, value int"
    )
    expected_df = df.join(lookup_df, "key", how)
    assert collect_rows(
        join_lookup(df, lookup_df, ["key"], how), *expected_df.columns
    ) == collect_rows(expected_df)


@pytest.mark.parametrize("hot", [0, None])
def test_join_lookup_spreads_hot_key_across_partitions(crowded, hot):
    join_key = when(col("id") % 2 == 1, col("id")).otherwise(hot).alias("key")
    df = crowded.range(4000, numPartitions=16).select(join_key)
    joined_df = join_lookup(
        df, crowded.range(4000).select(col("id").alias("key"), "id"), ["key"]
    )
    assert largest_task_share(joined_df) < 0.3


def test_fits_broadcast_uses_uncompressed_size(spark):
    compressible_df = materialize(
        spark.range(200_000, numPartitions=1).select(lit("x" * 200).alias("key"))
    )
    assert not fits_broadcast(compressible_df)
    assert fits_broadcast(compressible_df.distinct())


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_lag_and_running_totals_handle_keys_spanning_partitions(request, session):
    rng = Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 40}"]), n, n % 7) for n in range(300)
    ]
    input_df = make_df(
        request.getfixturevalue(session), rows[::-1], "key string, n int, weight int"
    )
    expected_previous, expected_totals = {}, {}
    for _, group in groupby(
        sorted(rows, key=lambda row: row[0] or ""), lambda row: row[0]
    ):
        _, numbers, weights = zip(*group)
        expected_previous |= dict(zip(numbers, (None, *numbers)))
        for position, (n, running_total) in enumerate(
            zip(numbers, accumulate(weights)), 1
        ):
            expected_totals[n] = (n, position, running_total, sum(weights))

    lagged_df = with_previous(input_df, ["key"], ["n"], ["n"])
    assert dict(collect_rows(lagged_df, "n", "previous.n")) == expected_previous
    totals_df = with_running_totals(input_df, ["key"], ["n"], "weight")
    actual = collect_rows(totals_df, "n", "position", "running_total", "grand_total")
    assert actual == sorted(expected_totals.values())


def test_global_ranking_is_distributed_across_partitions(crowded):
    ranked_df = with_running_totals(crowded.range(4000), [], ["id"], "id")
    assert largest_task_share(ranked_df) < 0.5
    assert collect_rows(ranked_df, "id", "position") == [
        (n, n + 1) for n in range(4000)
    ]


def test_percentiles_and_medians_are_exact(crowded):
    rng = Random(0)
    groups = {
        size: sorted(rng.choices(range(-50, 50), k=size)) for size in (1, 2, 100, 201)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    histogram_df = histogram(
        make_df(crowded, rows, "size int, value int"), ["size"], "value"
    )
    actual_df = histogram_df.groupBy("size").agg(
        median("value"), percentile("value", 99)
    )
    assert collect_rows(actual_df) == [
        (
            size,
            statistics.median(values),
            np.percentile(values, 99, method="inverted_cdf"),
        )
        for size, values in groups.items()
    ]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(0).sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 130)]
    edges_df = make_df(
        spark, [*zip(chain, chain[1:]), *star, *star, (300, 300)], "a int, b int"
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([199, *range(100, 130)], 100)
    assert collect_rows(connected_components(edges_df)) == sorted(expected.items())


def test_adjusted_effects_match_closed_form_ridge_regression(crowded):
    rng, penalty = np.random.default_rng(0), 2.0
    owners = rng.choice(4, 200, p=[0.6, 0.2, 0.15, 0.05])
    clients = owners * 3 + rng.integers(0, 5, 200)
    outcomes = rng.normal(0.3 * owners - 0.1 * clients)
    design = np.hstack([np.eye(4)[owners], np.eye(14)[clients]])
    expected = np.linalg.solve(
        design.T @ design + penalty * np.eye(18),
        design.T @ (outcomes - outcomes.mean()),
    )

    df = make_df(
        crowded, zip(owners, clients, outcomes), "owner bigint, client bigint, y double"
    )
    actual_df = adjusted_effects(df, "owner", "client", col("y"), penalty)
    _, counts, effects = zip(*collect_rows(actual_df))
    assert list(counts) == list(np.bincount(owners))
    assert effects == pytest.approx(expected[:4], abs=1e-6)
