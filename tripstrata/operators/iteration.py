"""Iterative DataFrame transformations that run until convergence."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripstrata.errors import ConvergenceError
from tripstrata.sources.scratch import ScratchFolder, materialize
from tripstrata.sources.tables import (
    read_table,
    overwrite_with_metrics,
    overwrite_and_read,
)

Step = Callable[[DataFrame], DataFrame]


def iterate_until_converged(
    state: DataFrame, step: Step, unconverged_condition: str, max_steps: int
) -> DataFrame:
    """Apply ``step`` until no result row matches the SQL predicate ``unconverged_condition``.

    The state is checkpointed to two alternating tables in shared storage. This truncates the lineage, tolerates
    executor loss, and gives the optimizer actual sizes instead of estimates whose errors compound across joins.
    """
    with ScratchFolder(state.sparkSession, "iteration") as scratch:
        state = overwrite_and_read(state, f"{scratch.path}/0")
        for iteration in range(1, max_steps + 1):
            path, state = f"{scratch.path}/{iteration % 2}", step(state)
            metrics = overwrite_with_metrics(
                state, path, unsettled=expr(f"count_if({unconverged_condition})")
            )
            state = read_table(state.sparkSession, path, state.schema)
            if not metrics["unsettled"]:
                return materialize(state)
    raise ConvergenceError(f"no stable result after {max_steps} steps")


def find_fixed_point(
    state: DataFrame,
    step: Step,
    value_col: str,
    tolerance: float,
    max_steps: int,
    stride: int,
) -> DataFrame:
    """Apply ``step`` until every row's relative change in ``value_col`` over ``stride`` steps is within ``tolerance``.

    Values must be positive, and the remaining columns form the row key. Each batch of ``stride`` steps runs as one
    query plan and only its result is checkpointed, so ``step`` should read its input only once.
    """
    keys = [name for name in state.columns if name != value_col]

    def apply_steps(checkpoint_df: DataFrame) -> DataFrame:
        previous_df = current_df = checkpoint_df.select(*keys, value_col)
        for _ in range(stride):
            current_df = step(current_df)
        return current_df.join(
            previous_df.withColumnRenamed(value_col, "previous"), keys
        )

    unconverged_condition = f"abs({value_col} - previous) > {tolerance}D * previous"
    return iterate_until_converged(
        state, apply_steps, unconverged_condition, max_steps // stride + 2
    ).drop("previous")
