"""Test the predefined corpus queries on the supplied tables."""

import hashlib

import numpy as np
import pandas as pd
import pytest
import tokenizers

from peerlens.llm import definitions, queries
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpus import run_reference_sql

REFERENCE_SQL_BY_QUERY = {
    queries.near_duplicates: definitions.NEAR_DUPLICATES_SQL,
    queries.nearest_vectors: definitions.NEAREST_VECTORS_SQL,
    queries.url_verdicts: definitions.URL_VERDICTS_SQL,
    queries.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
    queries.repeated_bytes: definitions.REPEATED_BYTES_SQL,
    queries.without_shared_lines: definitions.WITHOUT_SHARED_LINES_SQL,
    queries.exact_duplicates: definitions.EXACT_DUPLICATES_SQL,
}


@pytest.fixture(scope="module")
def documents(data_dir):
    return pd.read_parquet(f"{data_dir}/documents.parquet")


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_table(
        query(spark, data_dir),
        run_reference_sql(REFERENCE_SQL_BY_QUERY[query], data_dir),
    )


def test_quality_verdicts_match_reference_counts_and_labels(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir)
    counts = run_reference_sql(definitions.TEXT_STATISTICS_SQL, data_dir)
    assert_same_table(result.select(counts.column_names), counts)
    labeled = (
        result.where("NOT base_failed")
        .toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )
    keep_rate = labeled.groupby("quality").kept.mean()
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.1


def test_token_digests_match_reference_tokenizer(spark, data_dir, documents):
    tokenizer = tokenizers.Tokenizer.from_file(queries.tokenizer_path())
    expected = []
    for doc_id, text in zip(documents.doc_id, documents.text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert_same_rows(queries.token_digests(spark, data_dir).collect(), expected)


def test_predicts_language_of_held_out_documents(spark, data_dir, documents):
    result = (
        queries.predicted_languages(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(documents)
    )
    held_out = result[result.held_out]
    assert len(result) == len(documents) and result.score.between(0, 1).all()
    assert 0.2 < len(held_out) / len(result) < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97


def test_training_mix_is_half_english(spark, data_dir, documents):
    result = queries.training_mix(spark, data_dir).toArrow().to_pandas()
    expected_tokens = result.n_tokens * result.keep_probability
    assert len(result) == len(documents)
    assert expected_tokens.sum() == pytest.approx(result.n_tokens.sum() / 2)
    assert expected_tokens[result.lang == "en"].sum() == pytest.approx(
        expected_tokens.sum() / 2
    )
