"""Skew tests: a heavily duplicated row must not end up in a single task when results are joined back to the input."""

import random

import pytest

from peerlens.llm.boilerplate import remove_shared_lines
from peerlens.llm.frames import store
from peerlens.llm.near.duplicates import group_near_duplicates
from peerlens.llm.repeats.byte_strings import remove_earlier_strings
from peerlens.llm.repeats.passages import remove_repeated_passages
from peerlens.llm.urls import classify_urls, keyword_rules
from peerlens.session import using_settings
from tests.llm.corpus import make_df, get_physical_plan, generate_prose

# Reproduce Spark's default planning for a large table at test scale. Callers need not force skew join optimization.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.files.minPartitionNum": "8",
}


def judge_texts_as_urls(docs):
    rules = keyword_rules(
        make_df(
            docs.sparkSession, [("casino", "block")], "keyword string, verdict string"
        )
    )
    return classify_urls(docs, rules, id_col="doc_id", url_col="text")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [
        (n, f"{generate_prose(rng)}\nA shared line.", f"site{n}") for n in range(20)
    ]
    skewed_rows = [(*row, rng.randbytes(200)) for row in rows + [rows[7]] * 500]
    return store(
        make_df(
            spark, skewed_rows, "doc_id long, text string, source string, note binary"
        ).repartition(8)
    )


@pytest.mark.parametrize(
    "operator",
    [
        judge_texts_as_urls,
        remove_shared_lines,
        remove_repeated_passages,
        remove_earlier_strings,
        group_near_duplicates,
    ],
)
def test_skew_join_splits_duplicate_rows_across_tasks(spark, docs, operator):
    result = operator(docs)
    with using_settings(spark, LARGE_TABLE_SETTINGS):
        notes = [row.note for row in result.collect()]
    assert sorted(notes) == sorted(row.note for row in docs.collect())
    assert "SortMergeJoin(skew=true)" in get_physical_plan(result)
