"""Predict inquiry outcomes from features available when the inquiry is created.

Models are trained on older inquiries and score the most recent ones, whose labels are masked
before any feature is computed. Clients and owners have too high a cardinality for one coefficient
each, so they use leave-one-out target encoding, implemented as a join.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    when,
)

from feedmart.functions.dates import utc_date
from feedmart.functions.text import normalize_currency_code, normalize_owner_name
from feedmart.operators.days import day_literal, get_landing_date_range
from feedmart.operators.dimensions import with_is_top
from feedmart.operators.facts import inquiries
from feedmart.operators.joins import join_lookup
from feedmart.workspace import materialize

HOLDOUT_DAYS = 14

_INPUT_COLUMNS = (
    "prpc_lob_seq_id",
    "client_id",
    "inqr_amt",
    "inqr_amt_ccy",
    "case_own_nm",
)
_CATEGORICAL_COLUMNS = ("prpc_lob_seq_id", "owner", "client_id")
_FEATURE_COLUMNS = [
    *(f"{name}_lift" for name in _CATEGORICAL_COLUMNS),
    "relative_amount",
    "is_top",
]
# Number of pseudo-observations used to smooth each category's mean toward the global mean.
_PRIOR_WEIGHT = 20


def predict_reopening(lines: DataFrame, top_clients: DataFrame) -> DataFrame:
    """Return the actual ``reopened`` flag and predicted ``risk`` for each holdout inquiry."""
    cases = inquiries(lines, *_INPUT_COLUMNS, "landed_at", "ropn_cn").filter(
        isnotnull("ropn_cn")
    )
    labelled = cases.withColumn("outcome", col("ropn_cn") > 0)
    label = col("outcome").cast("double")
    scored = _fit_and_predict(
        _build_examples(labelled, label, lines), top_clients, "binomial"
    )
    return scored.toDF("inqr_id", "reopened", "risk")


def predict_first_tat(lines: DataFrame, top_clients: DataFrame) -> DataFrame:
    """Return ``first_tat`` and ``predicted_tat`` per holdout inquiry, using a log-scale model."""
    cases = inquiries(lines, *_INPUT_COLUMNS, "landed_at", "first_tat").filter(
        col("first_tat") >= 0
    )
    labelled = cases.withColumnRenamed("first_tat", "outcome")
    label = log1p("outcome")
    scored = _fit_and_predict(
        _build_examples(labelled, label, lines), top_clients, "gaussian"
    )
    tat_days = expm1(greatest("prediction", lit(0.0)))
    return scored.withColumn("prediction", tat_days).toDF(
        "inqr_id", "first_tat", "predicted_tat"
    )


def _build_examples(cases: DataFrame, label: Column, lines: DataFrame) -> DataFrame:
    """Return each case's model inputs and ``label``, which is null for holdout cases."""
    _, last_day = get_landing_date_range(lines)
    is_training = utc_date("landed_at") <= day_literal(last_day) - HOLDOUT_DAYS
    examples = cases.select(
        "inqr_id",
        "outcome",
        "prpc_lob_seq_id",
        "client_id",
        normalize_owner_name("case_own_nm").alias("owner"),
        normalize_currency_code("inqr_amt_ccy").alias("currency"),
        log(F.abs(col("inqr_amt").cast("double"))).alias("log_amount"),
        when(is_training, label).alias("label"),
    )
    return materialize(examples)


def _fit_and_predict(
    examples: DataFrame, top_clients: DataFrame, family: str
) -> DataFrame:
    mean, label_range = examples.agg(
        avg("label"), F.max("label") - F.min("label")
    ).first()
    if not label_range:
        scored = examples.withColumn("prediction", lit(mean or 0.0))
    else:
        assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
        encoded = assembler.transform(
            materialize(_encode_features(examples, top_clients, mean))
        )
        estimator = GeneralizedLinearRegression(family=family, regParam=1e-5, tol=1e-3)
        scored = estimator.fit(encoded.filter(isnotnull("label"))).transform(encoded)
    return scored.filter(isnull("label")).select("inqr_id", "outcome", "prediction")


def _encode_features(
    examples: DataFrame, top_clients: DataFrame, global_mean: float
) -> DataFrame:
    """Build numeric features for each example, using aggregates from the training set only."""
    residual = col("label") - global_mean

    def join_training_stats(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
        stats = examples.filter(isnotnull("label")).groupBy(key).agg(*agg_exprs)
        return join_lookup(df, materialize(stats), [key], skewed_like=examples)

    with_avg_amount = join_training_stats(
        with_is_top(examples, top_clients), "currency", avg("log_amount").alias("usual")
    )
    encoded = with_avg_amount.withColumn(
        "relative_amount", col("log_amount") - col("usual")
    )
    # Leave-one-out: exclude each training inquiry from its category's mean to avoid target leakage.
    loo_count = col("count") - isnotnull("label").cast("int")
    lift = (col("excess") - coalesce(residual, lit(0.0))) / (loo_count + _PRIOR_WEIGHT)
    agg_exprs = F.sum(residual).alias("excess"), count("*").alias("count")
    for name in _CATEGORICAL_COLUMNS:
        joined = join_training_stats(encoded, name, *agg_exprs)
        encoded = joined.withColumn(f"{name}_lift", lift).drop("excess", "count")
    return encoded.select("inqr_id", "outcome", "label", *_FEATURE_COLUMNS).fillna(
        0.0, _FEATURE_COLUMNS
    )
