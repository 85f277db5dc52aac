"""Compare case owners' turnaround times, controlling for client mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, log1p

from feedmart.functions.text import normalize_owner_name
from feedmart.operators.effects import adjusted_effects
from feedmart.operators.facts import inquiries


def estimate_owner_factors(lines: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Estimate each owner's turnaround time relative to the baseline, controlling for client mix.

    ``tat_factor`` is above 1 for slower owners. ``penalty`` shrinks the effects of owners and
    clients with few inquiries toward the baseline.
    """
    cases = inquiries(lines, "case_own_nm", "client_id", "first_tat")
    valid_cases = cases.filter(col("first_tat") >= 0).dropna(
        subset=["case_own_nm", "client_id"]
    )
    with_owner = valid_cases.withColumn("owner", normalize_owner_name("case_own_nm"))
    effects = adjusted_effects(
        with_owner, "owner", "client_id", log1p("first_tat"), penalty
    )
    return effects.select(
        "owner",
        col("observations").alias("inquiries"),
        exp("effect").alias("tat_factor"),
    )
