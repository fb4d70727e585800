"""Iterative proportional fitting (raking) of sampling probabilities, capped at 1.

A cell is a combination of classes, one per attribute, and its weight is the product of its classes' scaling factors.
Its sampling probability is min(weight, 1). A step rescales one attribute's factors to bring each class's expected token
count to its target, and a sweep runs one step per attribute. Weights are stored in log space, so they never need
clipping. Small cell tables are fitted in memory; larger ones run the same steps in Spark SQL.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation

from peerlens.functions.expressions import aliased_columns
from peerlens.llm.frames import STORE_SETTINGS
from peerlens.operators.salting import join_group_summary
from peerlens.session import using_settings
from peerlens.sources.scratch import create_scratch_dir

# Selects between in-memory and distributed fitting. It does not affect the fitted weights.
CELLS_IN_MEMORY = 100_000


@dataclass(frozen=True)
class RakingConfig:
    """Stopping criteria. The fit converges once every class's relative token error is at most `tolerance`.

    Fitting also stops after `max_sweeps`, or when the error has plateaued for `patience` sweeps, which happens when
    the attributes have conflicting targets.
    """

    tolerance: float = 1e-8
    max_sweeps: int = 500
    patience: int = 20

    def follow(self, errors: Iterator[float]) -> tuple[float, int]:
        """Consume per-sweep errors until a stopping criterion is met. Return the final error and the sweep count."""
        history = []
        for error in errors:
            history.append(error)
            recent = history[-self.patience - 1 :]
            has_plateaued = (
                len(recent) > self.patience
                and max(recent) - min(recent) <= 1e-4 * error
            )
            if (
                error <= self.tolerance
                or has_plateaued
                or len(history) >= self.max_sweeps
            ):
                break
        return history[-1], len(history)


@dataclass(frozen=True)
class RakingResult:
    """The `cells` with their fitted `probability`, and the final maximum relative token error across classes."""

    cells: DataFrame
    error: float
    sweeps: int


def rake(
    cells: DataFrame, attributes: Sequence[str], raking: RakingConfig = RakingConfig()
) -> RakingResult:
    """Fit materialized cells with `tokens` and, per attribute, a class and its `<attribute>_wanted` token target."""
    has_positive_targets = " AND ".join(f"{name}_wanted > 0" for name in attributes)
    initial_df = cells.select(
        "*",
        *aliased_columns(
            log_weight=f"if({has_positive_targets}, 0D, double('-Infinity'))"
        ),
    )
    fit = _fit_in_memory if cells.count() <= CELLS_IN_MEMORY else _fit_by_joins
    fitted_df, fit_stats = fit(initial_df, attributes, raking)
    return RakingResult(
        fitted_df.select(
            *attributes, *aliased_columns(probability="exp(least(log_weight, 0D))")
        ),
        *fit_stats,
    )


def _fit_in_memory(
    cells: DataFrame, attributes: Sequence[str], raking: RakingConfig
) -> tuple[DataFrame, tuple[float, int]]:
    table = cells.toArrow().sort_by([(name, "ascending") for name in attributes])
    tokens = table["tokens"].to_numpy()
    log_weight = table["log_weight"].to_numpy().copy()

    def run_step(class_ids: np.ndarray, target: np.ndarray) -> float:
        is_capped = (log_weight >= 0) & (tokens > 0)
        capped_tokens = np.bincount(class_ids, tokens * is_capped)[class_ids]
        uncapped_tokens = np.bincount(
            class_ids, tokens * ~is_capped * np.exp(np.minimum(log_weight, 0))
        )[class_ids]
        slack = np.full(len(class_ids), np.inf)
        np.minimum.at(slack, class_ids[is_capped], log_weight[is_capped])
        threshold = capped_tokens + uncapped_tokens * np.exp(-slack[class_ids])
        with np.errstate(all="ignore"):
            uncapped_delta = np.where(
                uncapped_tokens > 0,
                np.log(target - capped_tokens) - np.log(uncapped_tokens),
                0,
            )
            delta = np.where(
                threshold < target,
                uncapped_delta,
                np.log(target / threshold) - slack[class_ids],
            )
            log_weight[:] += np.where(target > 0, delta, 0)
            return np.abs((capped_tokens + uncapped_tokens) / target - 1)[
                target > 0
            ].max(initial=0)

    encoded_classes = [
        table[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for name in attributes
    ]
    targets = [table[f"{name}_wanted"].to_numpy() for name in attributes]
    fit_stats = raking.follow(
        max(map(run_step, encoded_classes, targets)) for _ in count()
    )
    fitted_table = table.select(list(attributes)).append_column(
        "log_weight", pa.array(log_weight)
    )
    return cells.sparkSession.createDataFrame(fitted_table), fit_stats


def _fit_by_joins(
    cells: DataFrame, attributes: Sequence[str], raking: RakingConfig
) -> tuple[DataFrame, tuple[float, int]]:
    spark, scratch_dir, step_counter = (
        cells.sparkSession,
        create_scratch_dir(cells.sparkSession),
        count(),
    )

    def run_step(name: str) -> float:
        nonlocal cells
        # Alternate between two scratch tables so that disk usage does not grow with the number of sweeps.
        path, observation = f"{scratch_dir}/{next(step_counter) % 2}", Observation()
        updated_df = _apply_raking_step(cells, name, attributes).observe(
            observation, *aliased_columns(error="coalesce(max(error), 0D)")
        )
        updated_df.drop("error").write.parquet(path, "overwrite")
        cells = spark.read.schema(cells.schema).parquet(path)
        return observation.get["error"]

    with using_settings(spark, STORE_SETTINGS):
        fit_stats = raking.follow(max(map(run_step, attributes)) for _ in count())
    return cells, fit_stats


def _apply_raking_step(
    cells: DataFrame, name: str, attributes: Sequence[str]
) -> DataFrame:
    """Rescale the weights for one attribute, and add each class's `error` as measured before the update.

    A class's capped (`whole`) cells stay capped while its log weights decrease by less than `slack`. If the target
    exceeds the expected token count at that threshold, the uncapped (`partial`) cells are scaled to cover the
    remainder. Otherwise all cells are scaled down from the threshold.
    """
    target_col = f"{name}_wanted"
    is_capped = "log_weight >= 0 AND tokens > 0"
    with_totals_df = join_group_summary(
        cells.select("*", *aliased_columns(member=f"array({name})")),
        "member",
        ", ".join(attributes),
        whole=f"sum(if({is_capped}, tokens, 0))",
        partial=f"sum(if({is_capped}, 0, tokens * exp(least(log_weight, 0D))))",
        slack=f"min(if({is_capped}, log_weight, double('Infinity')))",
    )
    threshold = "(whole + partial * exp(-slack))"
    uncapped_delta = f"if(partial > 0, ln({target_col} - whole) - ln(partial), 0)"
    delta = f"if({threshold} < {target_col}, {uncapped_delta}, ln({target_col} / {threshold}) - slack)"
    return with_totals_df.selectExpr(
        *(column for column in cells.columns if column != "log_weight"),
        f"log_weight + if({target_col} > 0, {delta}, 0) AS log_weight",
        f"abs(try_divide(whole + partial, {target_col}) - 1) AS error",
    )
