"""Sample a corpus to meet target token shares across several attributes at once, in pure Spark SQL.

Tokens are summed per stratum: a combination of classes such as source, language and topic. Iterative proportional
fitting then finds one factor per class such that the products of the factors, used as sampling probabilities, meet
all target shares simultaneously. Each distinct value is its own class, regardless of cardinality.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.llm.frames import (
    WORD_PATTERN,
    join_results,
    quoted,
    unique_column_name,
    store,
    materialize_lookup,
    workspace,
)
from peerlens.llm.raking import RakingConfig, rake
from peerlens.operators.combine import join_null_safe


class TargetsNotMet(UserWarning):
    """The fitted mix misses a target, usually because the targets for different attributes conflict.

    A smaller `token_share` often helps: fully sampled classes leave no room to adjust for the other attributes.
    """


@dataclass(frozen=True)
class MixTarget:
    """Target token shares for the values of one column.

    Values listed in `shares` get that fixed share. The others split the remainder in proportion to their token counts
    raised to `exponent`: 1 preserves their distribution and 0 makes it uniform. Null is treated as an unlisted value.
    Shares of absent values are redistributed proportionally. Sampling is without replacement, so a value with too few
    tokens is fully sampled. Its shortfall goes to unlisted values first, and to listed values only if those run out.
    """

    column: str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"The shares of {self.column} must not be negative or add up to more than 1."
            )

    def share_of(self, col: str) -> str:
        """Return SQL for the fixed share of the value in `col`, or null if it has none."""
        cases = " ".join(
            f"WHEN {literal(name)} THEN {literal(float(share))}"
            for name, share in self.shares.items()
        )
        return f"CASE {col} {cases} END" if cases else "double(NULL)"

    def wanted_tokens(
        self, strata: DataFrame, col: str, token_share: float
    ) -> DataFrame:
        """Return the target token count (`wanted`) for each value of `col` when sampling `token_share` of all `tokens`.

        Each target is capped at the total `supply` of that value's strata.
        """
        share_expr = self.share_of(col)
        exponent = literal(float(self.exponent))
        classes = store(
            strata.groupBy(col)
            .agg(*aliased_columns(tokens="sum(tokens)", supply="sum(supply)"))
            .selectExpr(
                "*",
                f"if(supply > 0, nvl({share_expr}, 0D), 0D) AS fixed",
                f"if(supply > 0 AND {share_expr} IS NULL, pow(tokens, {exponent}), 0D) AS free",
            )
        )
        n_tokens, fixed_share, free_supply = _collect_sums(
            classes, "tokens", "fixed", "if(free > 0, supply, 0)"
        )
        budget = token_share * n_tokens
        free_share = round(1.0 - sum(self.shares.values()), 9) if free_supply else 0.0
        (fixed_budget,) = _collect_sums(
            classes,
            f"least(supply, fixed * {literal(budget / (fixed_share + free_share or 1))})",
        )
        free_budget = min(budget - fixed_budget, free_supply) if free_share > 0 else 0.0
        fixed_level = _water_filling_level(classes, "fixed", budget - free_budget)
        free_level = _water_filling_level(classes, "free", free_budget)
        return classes.select(
            col,
            *aliased_columns(
                wanted=f"least(supply, fixed * {literal(fixed_level)} + free * {literal(free_level)})"
            ),
        )


def mix_to_targets(
    docs: DataFrame,
    targets: Sequence[MixTarget],
    token_share: float = 0.5,
    seed: int = 0,
    tokens_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    raking: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Add `n_tokens`, `keep_probability` and `sampled` to every row, sampling about `token_share` of the tokens.

    Token counts come from `tokens_col` if given, otherwise from word counts. Sampling hashes the seed, id and text, so
    it is deterministic across runs and clusters, and duplicate rows get the same result. If fitting does not converge,
    the last target is met most closely and a `TargetsNotMet` warning reports the error; use a warning filter to raise it.

    Null or empty text, or a null or negative count, gives 0 tokens. Such a row is sampled at its stratum's rate, or
    never if one of its classes has no tokens at all. Long texts are not truncated. Ids may be null or duplicated.
    Empty input produces empty output. Added columns replace input columns of the same name.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Give at least one target, and a token share above 0 and up to 1."
        )
    count_expr = (
        quoted(tokens_col)
        if tokens_col
        else f"regexp_count({quoted(text_col)}, {WORD_PATTERN})"
    )
    tokens = f"greatest(bigint({count_expr}), 0L)"
    attributes = {
        f"value_{i}": f"string({quoted(target.column)})"
        for i, target in enumerate(targets)
    }
    prob_col = unique_column_name(docs, "cell_probability")
    with workspace() as store_result:
        fit = rake(
            _build_strata(
                docs.select(*aliased_columns(**attributes, tokens=tokens)),
                targets,
                token_share,
            ),
            attributes,
            raking,
        )
        fitted_strata = store_result(fit.cells)
    if fit.error > raking.tolerance:
        message = f"After {fit.sweeps} sweeps, a class still misses its tokens by {100 * fit.error:.3g}%."
        warnings.warn(message, TargetsNotMet, stacklevel=2)
    # Array equality is null-safe for elements, so rows with null attributes still match their stratum.
    lookup = fitted_strata.selectExpr(
        f"array({', '.join(attributes)}) AS row_key", f"probability AS {prob_col}"
    )
    weighted = join_results(
        docs, materialize_lookup(lookup), f"array({', '.join(attributes.values())})"
    )
    uniform_hash = f"shiftrightunsigned(xxhash64({seed}, {quoted(id_col)}, {quoted(text_col)}), 11) / {literal(2.0**53)}"
    result_exprs = {
        "n_tokens": tokens,
        "keep_probability": prob_col,
        "sampled": f"{uniform_hash} < {prob_col}",
    }
    return weighted.withColumns(
        {name: F.expr(sql) for name, sql in result_exprs.items()}
    ).drop(prob_col)


def _build_strata(
    df: DataFrame, targets: Sequence[MixTarget], token_share: float
) -> DataFrame:
    """Sum `tokens` per combination of attribute values and join the target token count for each of its classes."""
    targets_by_col = dict(zip(df.columns, targets))
    is_excluded = " OR ".join(
        f"{target.share_of(col)} <=> 0" for col, target in targets_by_col.items()
    )
    totals = df.groupBy(*targets_by_col).agg(*aliased_columns(tokens="sum(tokens)"))
    strata = joined = store(
        totals.select("*", *aliased_columns(supply=f"if({is_excluded}, 0, tokens)"))
    )
    for col, target in targets_by_col.items():
        target_tokens = target.wanted_tokens(
            strata, col, token_share
        ).withColumnRenamed("wanted", f"{col}_wanted")
        joined = join_null_safe(joined, target_tokens, [col], "left")
    return store(joined)


def _collect_sums(classes: DataFrame, *exprs: str) -> Sequence[float]:
    return classes.selectExpr(
        *(f"nvl(double(sum({expr})), 0D)" for expr in exprs)
    ).first()


def _water_filling_level(classes: DataFrame, weight: str, budget: float) -> float:
    """Find the tokens per unit of `weight` that allocate as much of `budget` as the per-class supply allows.

    Each iteration caps exhausted classes at their supply and raises the level so that the others cover the shortfall.
    """
    level = 0.0
    while budget > 0:
        is_capped = f"{weight} > 0 AND supply <= {weight} * {literal(level)}"
        allocated, active_weight = _collect_sums(
            classes, f"if({is_capped}, supply, 0)", f"if({is_capped}, 0, {weight})"
        )
        if not active_weight or (budget - allocated) / active_weight <= level * (
            1 + 1e-12
        ):
            break
        level = (budget - allocated) / active_weight
    return level
