"""Anomaly scoring to prioritise inquiries for review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from feedmart.functions.text import normalize_currency_code, normalize_owner_name
from feedmart.operators.facts import inquiries
from feedmart.operators.joins import join_lookup
from feedmart.operators.ordered import with_running_totals
from feedmart.operators.skew import SALT_BUCKETS_COL, HotKeys
from feedmart.workspace import materialize

# Pseudo-count of average inquiries used to shrink each client's statistics towards the population.
_PRIOR_WEIGHT = 5


def rank_anomalies(feed_df: DataFrame) -> DataFrame:
    """Rank all inquiries by how much they deviate from the same client's other inquiries.

    ``score`` sums four surprisal terms, each essentially a negative log-likelihood: amount within
    its currency, turnaround within its line of business, reopen count and owner.
    ``main_reason`` names the largest term. Missing values contribute zero.
    """
    fields = (
        "client_id",
        "prpc_lob_seq_id",
        "inqr_amt",
        "inqr_amt_ccy",
        "ropn_cn",
        "case_own_nm",
    )
    output_cols = [
        "inqr_id",
        "client_id",
        "inqr_amt",
        "currency",
        "first_tat",
        "ropn_cn",
        "owner",
    ]
    normalized_cols = {
        "currency": normalize_currency_code("inqr_amt_ccy"),
        "owner": normalize_owner_name("case_own_nm"),
    }
    normalized_df = inquiries(feed_df, *fields, "first_tat").withColumns(
        normalized_cols
    )
    inquiries_df = materialize(
        normalized_df.select(*output_cols, "prpc_lob_seq_id"), dense=True
    )

    amount_z_df = _with_z_scores(
        inquiries_df, inquiries_df, "currency", {"amount": _signed_log("inqr_amt")}
    )
    lob_measures = {
        "turnaround": _signed_log("first_tat"),
        "reopenings": _signed_log("ropn_cn"),
    }
    z_scores_df = _with_z_scores(
        amount_z_df, inquiries_df, "prpc_lob_seq_id", lob_measures
    )
    surprisal_df = _with_surprisal_scores(z_scores_df, ["amount", *lob_measures])

    reasons = ["amount", *lob_measures, "owner"]
    terms = [col(f"{reason}_surprise") for reason in reasons]
    named_terms = [
        struct(t.alias("size"), lit(r).alias("reason")) for r, t in zip(reasons, terms)
    ]
    score = sum(terms[1:], terms[0]).alias("score")
    main_reason = greatest(*named_terms)["reason"].alias("main_reason")
    scored_df = materialize(
        surprisal_df.select(*output_cols, score, main_reason), dense=True
    )
    sortable_df = scored_df.withColumn("descending", -col("score"))
    ranked_df = with_running_totals(sortable_df, [], ["descending", "inqr_id"], "score")
    return ranked_df.select(col("position").alias("rank_no"), *scored_df.columns)


def _signed_log(name: str) -> Column:
    value = col(name).cast("double")
    return signum(value) * log1p(F.abs(value))


def _with_z_scores(
    df: DataFrame, population_df: DataFrame, group_col: str, measures: dict[str, Column]
) -> DataFrame:
    """Add a z-score for each measure, using ``population_df`` statistics per ``group_col``."""
    stats_df = population_df.groupBy(group_col).agg(
        *(
            array(avg(value), stddev_pop(value)).alias(name)
            for name, value in measures.items()
        )
    )
    z_scores = {
        name: try_divide(value - col(name)[0], col(name)[1])
        for name, value in measures.items()
    }
    joined_df = join_lookup(
        df, materialize(stats_df), [group_col], skewed_like=population_df
    )
    return joined_df.withColumns(z_scores)


def _with_client_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add per-client totals of ``measures`` and inquiry counts for this and the most common owner.

    These are null when the client is null. Non-skewed clients use a window with a single shuffle.
    Hot clients use map-side partial aggregation, and the totals are joined back to their rows.
    """
    aggs = {}
    for name in measures:
        aggs[f"{name}_count"] = count(name)
        aggs[f"{name}_sum"] = F.sum(name)
        aggs[f"{name}_squares"] = F.sum(col(name) ** 2)
    hot_keys = HotKeys.find(df, ["client_id"])
    if not hot_keys:
        return _client_stats_by_window(df, aggs)
    marked_df = hot_keys.mark(df)
    regular_df = marked_df.filter(isnull(SALT_BUCKETS_COL)).drop(SALT_BUCKETS_COL)
    hot_df = materialize(
        marked_df.filter(isnotnull(SALT_BUCKETS_COL)).drop(SALT_BUCKETS_COL)
    )
    return _client_stats_by_window(regular_df, aggs).unionByName(
        _client_stats_by_join(hot_df, aggs)
    )


def _client_stats_by_window(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    client_window = Window.partitionBy("client_id")
    pair_window = Window.partitionBy("client_id", "owner")
    has_client = isnotnull("client_id")
    pair_count = when(has_client & isnotnull("owner"), count("owner").over(pair_window))
    counted_df = df.repartition("client_id").withColumn("with_owner", pair_count)
    client_aggs = {"with_usual_owner": F.max("with_owner"), **aggs}
    return counted_df.withColumns(
        {
            name: when(has_client, agg.over(client_window))
            for name, agg in client_aggs.items()
        }
    )


def _client_stats_by_join(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    pair_stats_df = materialize(
        df.groupBy("client_id", "owner").agg(
            count("owner").alias("with_owner"),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
    )
    client_stats_df = pair_stats_df.groupBy("client_id").agg(
        F.max("with_owner").alias("with_usual_owner"),
        *(F.sum(name).alias(name) for name in aggs),
    )
    pair_counts_df = pair_stats_df.select("client_id", "owner", "with_owner")
    counted_df = join_lookup(df, pair_counts_df, ["client_id", "owner"])
    return join_lookup(
        counted_df, materialize(client_stats_df), ["client_id"], skewed_like=df
    )


def _with_surprisal_scores(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add the surprisal of each z-score and of the owner, given the client's other inquiries."""
    stats_df = _with_client_stats(df, measures)
    owner_rarity = (col("with_usual_owner") + _PRIOR_WEIGHT) / (
        col("with_owner") + _PRIOR_WEIGHT
    )
    surprisals = {"owner_surprise": log(owner_rarity)}
    for name in measures:
        value = col(name)
        effective_count = col(f"{name}_count") - 1 + _PRIOR_WEIGHT
        mean = coalesce((col(f"{name}_sum") - value) / effective_count, lit(0.0))
        mean_square = (
            col(f"{name}_squares") - value**2 + _PRIOR_WEIGHT
        ) / effective_count
        variance = coalesce(mean_square, lit(1.0)) - mean**2
        surprisals[f"{name}_surprise"] = try_divide((value - mean) ** 2, 2 * variance)
    return stats_df.withColumns(surprisals).fillna(0.0, list(surprisals))
