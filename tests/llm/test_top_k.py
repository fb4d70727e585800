import random

import pytest

from peerlens.llm.top_k import quantize, top_k_inner_products
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df

SCHEMA = "vec_id long, embedding array<long>, score string"


def brute_force(rows, queries, k):
    def filter_valid_vectors(records):
        return [(i, v) for i, v, _ in records if None not in (i, v) and None not in v]

    results = []
    for query_id, query in filter_valid_vectors(queries):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in filter_valid_vectors(rows)
            if i != query_id
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("k", "slices", "block_size"), [(5, 2, 8192), (7, 3, 16), (400, 1, 100)]
)
def test_top_k_matches_brute_force_on_edge_cases(spark, k, slices, block_size):
    rng = random.Random(k)
    vectors = [[rng.randint(-4, 4) for _ in range(7)] for _ in range(150)] + [
        [3, -3, 3, 0, 1, 2, 2]
    ] * 80
    vectors += [
        [0] * 7,
        [],
        [9, 9],
        None,
        [1, None],
        [2**31] * 7,
        [2**29 + 1, 1],
        [2**29 + 3, -1],
        [1] * 3000,
    ]
    rows = [
        (i, vector, "x")
        for i, vector in zip(rng.sample(range(-100, 1000), len(vectors)), vectors)
    ]
    rows += [rows[0], (rows[1][0], [4] * 7, "x"), (None, [4] * 7, "x")]
    queries = rows[::8] + rows[-12:]
    result = top_k_inner_products(
        make_df(spark, rows, SCHEMA),
        make_df(spark, queries, SCHEMA),
        k,
        slices,
        block_size,
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result.collect(), brute_force(rows, queries, k))


def test_large_norm_vectors_score_exactly_and_overflow_raises_only_within_top_k(spark):
    vectors = {0: [1.0, 0.0], 1: [2e7, 0.0], 2: [0.5, 0.5], 20: [2e7, 1.0]}
    df = make_df(spark, vectors.items(), "vec_id long, v array<float>")
    df = df.selectExpr("vec_id", f"{quantize('v', 64)} AS embedding")
    rows = [(i, [int(64 * x) for x in vector], "x") for i, vector in vectors.items()]
    actual = top_k_inner_products(df, df.where("vec_id % 20 = 0")).collect()
    assert len(actual) == 6
    assert_same_rows(actual, brute_force(rows, rows[::3], 20))

    # Element-wise products with the query exceed 64 bits. They cancel out in the first two rows, but not in the last.
    rows = [
        (1, [2**62, 1 - 2**62], "x"),
        (2, [2**62, -(2**62)], "x"),
        (3, [1, 1], "x"),
        (4, [-(2**63), 0], "x"),
    ]
    queries = [(0, [2**40, 2**40], "x")]
    input_dfs = make_df(spark, rows, SCHEMA), make_df(spark, queries, SCHEMA)
    assert_same_rows(
        top_k_inner_products(*input_dfs, k=2, block_size=1).collect(),
        brute_force(rows, queries, 2),
    )
    with pytest.raises(Exception, match="exceeds 64 bits"):
        top_k_inner_products(*input_dfs, k=4).collect()


@pytest.mark.parametrize(("length_spread", "share_of_a_pass"), [(0, 1), (12, 0.4)])
def test_scores_are_not_recomputed_and_small_norm_vectors_are_pruned(
    spark, length_spread, share_of_a_pass
):
    rng = random.Random(1)
    work_counter = spark.sparkContext.accumulator(0)
    scales = [2 ** rng.uniform(0, length_spread) for _ in range(1000)]
    rows = [
        (i, [round(rng.gauss(0, 20) * scale) for _ in range(6)], "x")
        for i, scale in enumerate(scales)
    ]
    input_dfs = make_df(spark, rows, SCHEMA), make_df(spark, rows[::20], SCHEMA)
    actual = top_k_inner_products(
        *input_dfs, k=3, slices=2, block_size=25, work=work_counter
    ).collect()
    assert_same_rows(actual, brute_force(rows, rows[::20], 3))
    assert 0 < work_counter.value <= share_of_a_pass * 2 * 1000 * 50


def test_empty_vectors_or_queries_return_no_rows(spark):
    single_row_df = make_df(spark, [(1, [1], "x")], SCHEMA)
    empty_df = make_df(spark, [], SCHEMA)
    assert (
        top_k_inner_products(empty_df, single_row_df)
        .union(top_k_inner_products(single_row_df, empty_df))
        .collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [0.1, None],
        [float("nan")],
        [float("-inf")],
    ]
    result = make_df(
        spark, [[vector] for vector in vectors], "v array<float>"
    ).selectExpr(quantize("v", 64))
    assert [row[0] for row in result.collect()] == [
        [32, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]
