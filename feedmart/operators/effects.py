"""Ridge regression on two crossed factors, each of which may have too many levels for one machine.

The second factor is eliminated in closed form, leaving a linear system ``A x = b`` in the effects
``x`` of the first. It is solved by conjugate gradients with a diagonal preconditioner, using the
Chronopoulos and Gear (1989) variant that needs one reduction per iteration. Each iteration collects
only three scalars to the driver. The vectors are columns of one DataFrame with a row per level:

* ``effect``: x;
* ``residual``: b - A x;
* ``response``: A applied to the preconditioned residual;
* ``direction`` and ``image``: the search direction, and A applied to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from feedmart.operators.joins import choose_join_strategy
from feedmart.workspace import clean_scratch_except, materialize, releases_scratch


@releases_scratch
def adjusted_effects(
    df: DataFrame,
    factor: str,
    nuisance: str,
    outcome: Column,
    penalty: float,
    tolerance: float = 1e-6,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return ``observations`` and the ``effect`` on the centred outcome for each ``factor`` level.

    The effects of both factors jointly minimise the squared errors plus ``penalty`` times the
    squared effects. Each returned effect is within ``tolerance`` of the exact solution.
    """
    grouped = df.groupBy(factor, nuisance)
    cells = materialize(
        grouped.agg(count("*").alias("n"), F.sum(outcome).alias("total"))
    )
    system = _ReducedSystem(cells, factor, nuisance, penalty)
    residual = col("residual")
    preconditioned = residual / (col("n") + penalty)

    zeros = dict.fromkeys(("effect", "direction", "image"), lit(0.0))
    state = materialize(system.right_hand_side("residual").withColumns(zeros))
    prev_norm = prev_step_size = None
    for _ in range(max_iterations):
        state = materialize(system.apply(state, preconditioned, "response"))
        clean_scratch_except(cells, state)
        norm, curvature, max_residual = state.agg(
            F.sum(preconditioned * residual),
            F.sum(preconditioned * col("response")),
            F.max(F.abs(residual)),
        ).first()
        if norm:
            momentum = norm / prev_norm if prev_norm else 0.0
            step_size = norm / (
                curvature - (momentum * norm / prev_step_size if prev_norm else 0.0)
            )
            state = _update_solver_state(state, preconditioned, momentum, step_size)
            prev_norm, prev_step_size = norm, step_size
        # Diagonal dominance with a margin of penalty bounds the error by max_residual / penalty.
        if not norm or max_residual / penalty <= tolerance:
            return state.select(factor, col("n").alias("observations"), "effect")
    raise RuntimeError(
        f"the effects of {factor} did not settle within {max_iterations} steps"
    )


class _ReducedSystem:
    """``A`` and ``b``, stored as ``cells``: the count ``n`` and outcome ``total`` per level pair."""

    def __init__(
        self, cells: DataFrame, factor: str, nuisance: str, penalty: float
    ) -> None:
        self.cells = cells
        self.factor = factor
        self.nuisance = nuisance
        self.penalty = penalty
        self._join_on = {
            key: choose_join_strategy(cells, cells.groupBy(key).count(), [key])
            for key in (factor, nuisance)
        }

    def right_hand_side(self, output_col: str) -> DataFrame:
        """Return each level with its count ``n`` and its entry of ``b`` in ``output_col``."""
        mean = self.cells.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
        centred = col("total") - col("n") * mean
        grouped = self.cells.groupBy(self.factor)
        totals = grouped.agg(F.sum("n").alias("n"), F.sum(centred).alias(output_col))
        return self._less_absorbed(
            totals, output_col, self.cells.withColumn("value", centred)
        )

    def apply(self, levels: DataFrame, vector: Column, output_col: str) -> DataFrame:
        """Add the product of ``A`` and ``vector`` to ``levels`` as ``output_col``."""
        entries = levels.select(self.factor, vector.alias("entry"))
        joined_df = self._join_on[self.factor](self.cells, entries)
        cell_values = joined_df.withColumn("value", col("n") * col("entry"))
        diagonal = levels.withColumn(output_col, (col("n") + self.penalty) * vector)
        return self._less_absorbed(diagonal, output_col, cell_values)

    def _less_absorbed(
        self, levels: DataFrame, target_col: str, cell_values: DataFrame
    ) -> DataFrame:
        """Subtract from ``target_col`` the part of ``value`` explained by the nuisance effects."""
        nuisance_effect = (F.sum("value") / (F.sum("n") + self.penalty)).alias("fitted")
        fitted_df = cell_values.groupBy(self.nuisance).agg(nuisance_effect)
        absorbed_df = (
            self._join_on[self.nuisance](self.cells, fitted_df)
            .groupBy(self.factor)
            .agg(F.sum(col("n") * col("fitted")).alias("absorbed"))
        )
        joined_df = levels.join(absorbed_df, self.factor)
        return joined_df.withColumn(target_col, col(target_col) - col("absorbed")).drop(
            "absorbed"
        )


def _update_solver_state(
    state: DataFrame, preconditioned: Column, momentum: float, step_size: float
) -> DataFrame:
    direction = preconditioned + momentum * col("direction")
    direction_matvec = col("response") + momentum * col("image")
    return state.withColumns(
        {
            "direction": direction,
            "image": direction_matvec,
            "effect": col("effect") + step_size * direction,
            "residual": col("residual") - step_size * direction_matvec,
        }
    )
