"""Salted joins that distribute skewed keys across many tasks.

Each row is assigned one of 64 salts. The lookup side tracks the salts seen for each key in a bitmask and is
replicated only for those salts, so the lookup row of a key with a single salt is not duplicated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import aliased_columns

SALT_MASK_AGG = "bit_or(shiftleft(1L, salt))"
ALL_SALTS_MASK = "-1L"


def salt_expr(*columns: str) -> str:
    return f"int(pmod(xxhash64({', '.join(columns)}), 64))"


def replicate_per_salt(lookup_df: DataFrame) -> DataFrame:
    """Replicate each lookup row once per `salt` set in its `salts` bitmask."""
    set_bits_expr = "filter(sequence(0, 63), bit -> getbit(salts, bit) = 1)"
    single_salt_expr = "array(bit_count(try_subtract(salts, 1)))"
    salt_array_expr = (
        f"if(bit_count(salts) = 1 AND salts > 0, {single_salt_expr}, {set_bits_expr})"
    )
    return lookup_df.withColumn("salt", F.expr(f"explode({salt_array_expr})")).drop(
        "salts"
    )


def join_group_summary(
    df: DataFrame,
    key: str,
    salt_by: str,
    transform_summary: Callable[[DataFrame], DataFrame] = lambda summary_df: summary_df,
    **aggregates: str,
) -> DataFrame:
    """Add per-`key` aggregates to each row without shuffling a whole group into one task.

    Groups are summarized by partial aggregation and joined back on the key and a salt hashed from `salt_by`.
    `transform_summary` may filter the summaries, which drops those groups' rows, or join more columns to them.
    """
    salted_df = df.withColumn("salt", F.expr(salt_expr(salt_by)))
    summary_df = transform_summary(
        salted_df.groupBy(key).agg(*aliased_columns(salts=SALT_MASK_AGG, **aggregates))
    )
    return salted_df.join(replicate_per_salt(summary_df), [key, "salt"]).drop("salt")
