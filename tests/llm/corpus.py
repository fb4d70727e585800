"""Helpers for generating small synthetic corpora and checking operator results."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FUNCTION_WORDS = ("the", "of", "and", "to", "in")


def make_df(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]


def generate_prose(rng: random.Random, n_lines: int = 5) -> str:
    """Generate lines of twelve random words and four function words, each line ending in a period."""
    lines = [
        generate_words(rng, 12) + rng.choices(FUNCTION_WORDS, k=4)
        for _ in range(n_lines)
    ]
    return "\n".join(" ".join(rng.sample(line, len(line))) + "." for line in lines)


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    result = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), n_edits), generate_words(rng, n_edits)
    ):
        result[index] = word
    return result


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_operators(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|MapInArrow|GroupsInArrow|ExistingRDD", get_physical_plan(df)
    )
