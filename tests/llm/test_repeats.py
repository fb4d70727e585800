import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerlens.llm.arrays import Ragged, lengths_to_offsets, mix64
from peerlens.llm.repeats import exchange
from peerlens.llm.repeats.byte_strings import remove_earlier_strings
from peerlens.llm.repeats.fragments import Fragmenter
from peerlens.llm.repeats.passages import screen_by_symbols, remove_repeated_passages
from peerlens.llm.repeats.recompression import find_anchors_and_proofs
from peerlens.llm.repeats.run_length_index import RunLengthIndex
from tests.compare import assert_same_rows
from tests.llm.corpus import replace_random_words, make_df, generate_words, split_words

NAME_COLLISION_SCHEMA = (
    "doc_id long, text string, suspects string, N_REMOVED string, `row.key` string"
)


def to_ragged(strings):
    return Ragged.of_bytes(pa.array(strings, pa.binary()))


def edge_case_rows():
    rng = random.Random(4)
    passage = generate_words(rng, 80)
    one_window = generate_words(rng, 35)
    long_doc = generate_words(rng, 30_000)
    word_lists = [
        replace_random_words(rng, passage, rng.randint(0, 3)) for _ in range(40)
    ]
    word_lists += [
        generate_words(rng, 9) + passage[i : i + 30 + i] + generate_words(rng, 9)
        for i in range(12)
    ]
    word_lists += [rng.choices("ab", k=rng.randint(20, 120)) for _ in range(20)]
    word_lists += [
        one_window,
        ["x", *one_window],
        long_doc[:34],
        long_doc,
        long_doc[-50:],
        ["same"] * 35,
        ["run"] * 36,
        ["p", "q", "r"] * 20,
    ]
    texts = [
        "".join(word + rng.choices([" ", "\n", " \t"], [40, 1, 1])[0] for word in words)
        for words in word_lists
    ]
    texts += [None, "", " ", "\0" * 70, "\0" * 55, "é" * 40, "©" + "é" * 30]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    duplicate, prefix = (" ".join(generate_words(rng, 40)) for _ in range(2))
    return rows + [
        (2000, duplicate),
        (2000, duplicate),
        (2001, prefix),
        (2001, f"{prefix} more"),
        (None, texts[0]),
    ]


def flags_to_spans(flags):
    runs = [
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def repetitive_sequences(rng, alphabet_size):
    segments = [
        rng.choices(range(alphabet_size), k=rng.randint(1, 60)) for _ in range(6)
    ]
    segments += [
        rng.choices(range(alphabet_size), k=rng.randint(1, 4)) * rng.randint(2, 20)
        for _ in range(4)
    ]
    return [
        [
            value
            for segment in rng.choices(segments, k=rng.randint(0, 6))
            for value in segment[rng.randint(0, 3) :]
        ]
        for _ in range(60)
    ]


def symbol_anchors(words, width):
    return find_anchors_and_proofs(words, width)[0]


def assert_equal_windows_have_equal_anchors(sequences, width, find_anchors):
    keys_by_window = defaultdict(set)
    for batch in (sequences[:1], sequences[1:20], sequences[20:]):
        values = [value for sequence in batch for value in sequence]
        anchors = find_anchors(
            np.array(values, np.uint64),
            lengths_to_offsets(np.array([len(s) for s in batch])),
        )
        assert anchors.lengths.sum() == sum(
            max(len(sequence) - width + 1, 0) for sequence in batch
        )
        for start, length, key in zip(anchors.starts, anchors.lengths, anchors.keys):
            for pos in range(start, start + length):
                keys_by_window[tuple(values[pos : pos + width])].add(key)
    assert {len(keys) for keys in keys_by_window.values()} == {1}


@pytest.mark.parametrize("alphabet", [2, 3, 8, 250])
@pytest.mark.parametrize("width", [1, 6, 13, 35, 50])
def test_anchors_depend_only_on_window_content(alphabet, width):
    for seed in range(5):
        sequences = repetitive_sequences(random.Random(seed), alphabet)
        assert_equal_windows_have_equal_anchors(
            sequences,
            width,
            lambda values, offsets: symbol_anchors(
                Ragged(mix64(values + 1), offsets), width
            ),
        )
        assert_equal_windows_have_equal_anchors(
            sequences,
            width,
            lambda values, offsets: Fragmenter(width).anchors(
                Ragged(values.astype("u1"), offsets)
            ),
        )


def test_recompression_anchors_are_sparse_and_rarely_collide():
    words = mix64(np.random.default_rng(0).integers(1, 200, 50_000, np.uint64))
    anchors = symbol_anchors(Ragged(words, np.array([0, len(words)])), 35)
    assert len(anchors.keys) < len(words) / 8
    assert len(set(anchors.keys)) > 0.95 * len(anchors.keys)


@pytest.mark.parametrize("alphabet", [2, 8, 250])
@pytest.mark.parametrize("width", [2, 13, 35])
def test_equal_proof_keys_imply_equal_windows_and_proofs_are_disjoint(alphabet, width):
    sequences = repetitive_sequences(random.Random(width), alphabet)
    values = [value for sequence in sequences for value in sequence]
    words = Ragged(
        mix64(np.array(values, np.uint64) + 1),
        lengths_to_offsets(np.array([len(s) for s in sequences])),
    )
    _, proofs = find_anchors_and_proofs(words, width)
    spans_by_key, positions = defaultdict(set), []
    for start, length, key in zip(proofs.starts, proofs.lengths, proofs.keys):
        spans_by_key[key].add(tuple(values[start : start + length + width - 1]))
        positions += range(start, start + length)
    assert {len(spans) for spans in spans_by_key.values()} == {1} and len(
        spans_by_key
    ) < len(proofs.keys)
    assert (
        len(set(positions)) == len(positions)
        and words.window_starts(width)[positions].all()
    )


def test_symbol_screening_verifies_entire_duplicate_and_most_of_long_passage(spark):
    rng = random.Random(8)
    duplicate = generate_words(rng, 300)
    passage = generate_words(rng, 5000)
    texts = [
        duplicate,
        duplicate,
        duplicate,
        ["before", *passage],
        [*passage, "after"],
        generate_words(rng, 300),
    ]
    rows = [(" ".join(words), bytes([i]) * 12) for i, words in enumerate(texts)]
    screened = screen_by_symbols(
        make_df(spark, rows, "text string, row_key binary"), 35, 16, "suspects"
    ).collect()
    proven, witnessed = (
        Counter(
            {
                row.row_key[0]: sum(row[name].stops) - sum(row[name].starts)
                for row in screened
            }
        )
        for name in ("proven", "witnessed")
    )
    assert (
        proven[0]
        == proven[1]
        == proven[2]
        == witnessed[0] + witnessed[1] + witnessed[2]
        == 300 - 34
    )
    assert proven[3] == proven[4] == witnessed[3] + witnessed[4] > 0.85 * len(passage)
    assert proven[5] == 0


def test_detects_excerpt_of_symbol_verified_duplicate(spark):
    words = generate_words(random.Random(9), 400)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words)),
        (3, " ".join(["own", *words[200:235], "words"])),
    ]
    result = remove_repeated_passages(make_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(result.collect(), [(1, 400), (2, 400), (3, 35)])


byte_string_strategy = st.lists(st.sampled_from(b"\0ab\xff"), max_size=14).map(bytes)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.lists(byte_string_strategy, min_size=1, max_size=4), byte_string_strategy
        ),
        min_size=1,
        max_size=4,
    )
)
def test_matching_statistics_match_brute_force(collections):
    collection_ids = np.array(
        [i for i, (members, _) in enumerate(collections) for _ in members]
    )
    index = RunLengthIndex.build(
        to_ragged([member for members, _ in collections for member in members]),
        collection_ids,
    )
    actual = index.matching_statistics(
        to_ragged([pattern for _, pattern in collections]), np.arange(len(collections))
    )
    assert actual.tolist() == [
        max(
            n
            for n in range(len(pattern) - pos + 1)
            if any(pattern[pos : pos + n] in member for member in members)
        )
        for members, pattern in collections
        for pos in range(len(pattern))
    ]


def test_index_size_does_not_grow_with_duplicates():
    text = random.Random(5).randbytes(70)
    single_index, duplicated_index = (
        RunLengthIndex.build(to_ragged([text] * n), np.zeros(n, np.int64))
        for n in (1, 500)
    )
    assert (
        len(duplicated_index.keys)
        == len(duplicated_index.first_samples)
        == len(single_index.keys)
    )


@pytest.mark.parametrize("width", [35, 9])
def test_remove_repeated_passages_matches_brute_force(spark, width):
    rows = edge_case_rows()
    word_lists = [split_words(text) for _, text in rows]
    counts = Counter(
        tuple(words[i : i + width])
        for words in word_lists
        for i in range(len(words) - width + 1)
    )
    expected = []
    for (doc_id, _), words in zip(rows, word_lists):
        starts = [
            i
            for i in range(len(words) - width + 1)
            if counts[tuple(words[i : i + width])] > 1
        ]
        removed = {start + step for start in starts for step in range(width)}
        expected.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                len(words),
                len(removed),
            )
        )

    result = remove_repeated_passages(
        make_df(spark, [(*row, "x", "y", "z") for row in rows], NAME_COLLISION_SCHEMA),
        width,
    )
    assert result.columns == [
        "doc_id",
        "suspects",
        "row.key",
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert_same_rows(
        [
            (r.doc_id, split_words(r.text), r.n_words, r.n_removed)
            for r in result.collect()
        ],
        expected,
    )


def test_passage_removal_preserves_surrounding_whitespace(spark):
    rows = [(1, "é keep\none two\tthree\n end"), (2, "one two three")]
    result = (
        remove_repeated_passages(make_df(spark, rows), window_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_spans) for row in result] == [
        ("é keep\n\n end", [(8, 21)]),
        ("", [(0, 13)]),
    ]


@pytest.mark.parametrize(("width", "max_family"), [(50, 2048), (50, 3), (11, 20)])
def test_remove_earlier_strings_matches_brute_force(spark, width, max_family):
    rows = edge_case_rows()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, raw in sorted(row for row in encoded if row[0] is not None):
        for i in range(len(raw) - width + 1):
            min_id_by_window.setdefault(raw[i : i + width], doc_id)
    expected = []
    for doc_id, raw in encoded:
        removed = [False] * len(raw)
        for i in range(len(raw) - width + 1):
            if doc_id is not None and min_id_by_window[raw[i : i + width]] < doc_id:
                removed[i : i + width] = [True] * width
        remaining = bytes(
            byte for byte, is_removed in zip(raw, removed) if not is_removed
        )
        expected.append(
            (doc_id, "x", remaining, len(raw), sum(removed), flags_to_spans(removed))
        )

    docs = make_df(
        spark, [(*row, "x", "y", "z") for row in rows], NAME_COLLISION_SCHEMA
    )
    result = remove_earlier_strings(
        docs, width, max_family, keep=["doc_id", "suspects", "N_REMOVED"]
    ).collect()
    assert_same_rows(
        [(*row[:-1], list(map(tuple, row.removed_spans))) for row in result], expected
    )


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_earlier_strings])
def test_empty_table_has_no_repeats(spark, operator):
    assert operator(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_earlier_strings])
def test_removes_nothing_from_null_or_blank_texts(spark, operator):
    assert [
        row.n_removed
        for row in operator(make_df(spark, [(1, None), (2, ""), (3, " ")])).collect()
    ] == [0, 0, 0]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_earlier_strings])
def test_three_hop_shuffle_matches_single_hop(spark, monkeypatch, operator):
    docs = make_df(spark, edge_case_rows())
    single_hop = sorted(map(repr, operator(docs).collect()))
    monkeypatch.setattr(exchange, "FAN_OUT", 7)
    assert exchange.hop_strides(exchange.MIN_BUCKETS) == [49, 7, 1]
    assert sorted(map(repr, operator(docs).collect())) == single_hop


@pytest.mark.parametrize("n_buckets", [10**6, 25 * 10**6])
def test_record_packing_stays_efficient_with_millions_of_buckets(n_buckets):
    rng = np.random.default_rng(1)
    record_dtype = np.dtype(exchange.RECORD_FIELDS)
    first_stride, last_stride = exchange.hop_strides(n_buckets)
    buffer = np.zeros(exchange.BUFFER_BYTES // record_dtype.itemsize, record_dtype)
    buffer["key"] = rng.integers(0, 1 << 63, len(buffer))
    packed = exchange._pack_records(buffer, n_buckets, first_stride, sender=17)
    assert len(buffer) / len(packed) > 150 and set(
        packed["bucket"].to_numpy() % first_stride
    ) == {17}

    # An intermediate bucket holds as many records as a final one, all routed to its own range of final buckets.
    staged = buffer[:100_000].copy()
    staged["key"] = (
        3 * first_stride
        + staged["key"] % first_stride
        + n_buckets * (staged["key"] >> 40)
    )
    forwarded = pa.Table.from_batches(
        [exchange._pack_records(staged, n_buckets, last_stride, 3 * first_stride + 17)]
    )
    assert len(staged) / len(forwarded) >= 20
    assert sorted(exchange._unpack_records(forwarded, record_dtype)["key"]) == sorted(
        staged["key"]
    )
    for i, bucket in enumerate(forwarded["bucket"].to_pylist()):
        assert set(
            exchange._unpack_records(forwarded.slice(i, 1), record_dtype)["key"]
            % n_buckets
        ) == {bucket}
