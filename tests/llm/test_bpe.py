import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles

from peerlens.llm.arrays import Ragged
from peerlens.llm.bpe.codec import compile_tokenizer, decode, encode
from peerlens.llm.bpe.lexicon import Lexicon, compile_lexicon
from peerlens.llm.bpe.splitting import SURROGATES
from peerlens.llm.bpe.vocabulary import Vocabulary
from peerlens.llm.queries import tokenizer_path
from tests.llm.corpus import make_df, generate_prose

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x1c\x85\u3000'stmdlrevS1².é😀\0",
    "  ",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def tokenizer(spark):
    return compile_tokenizer(
        make_df(spark, [(1, generate_prose(random.Random(1), 30))] * 2),
        tokenizer_path(),
        lexicon_words=100,
    )


def reference_token_ids(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def make_lexicon(directory, entries):
    path = directory / "lexicon.fst"
    path.write_bytes(compile_lexicon(entries))
    return Lexicon.open(str(path))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, library, texts):
    assert tokenizer.encode(
        pa.array(texts, pa.string())
    ).to_lists().to_pylist() == reference_token_ids(library, texts)


def test_pre_tokenization_matches_reference_for_all_character_classes(
    tokenizer, library
):
    boundaries = np.flatnonzero(np.diff(tokenizer.splitter.kinds))
    code_points = sorted(
        {*range(0x250), *boundaries, *(boundaries + 1), sys.maxunicode}
        - set(SURROGATES)
    )
    texts = [f"a{c}1{c}!{c} {c}  {c}{c}" for c in map(chr, code_points)]
    _, word_offsets = tokenizer.splitter.split(Ragged.of_bytes(pa.array(texts)))
    assert np.diff(word_offsets).tolist() == [
        len(library.pre_tokenizer.pre_tokenize_str(text)) for text in texts
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, tokenizer, library, packed):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 4000),
        "".join(rng.choices("abcdefghé", k=30_000)),
        "a" * 5001,
        " " * 999 + "x",
        "=" * 65,
    ]
    texts += [None, "", "twice", "twice", "<|endof", "text|> <|endoftext|>'s"]
    docs = make_df(
        spark,
        [(None, text, "x") for text in texts],
        "doc_id long, text string, IDS string",
    )
    result = decode(encode(docs, tokenizer, packed), tokenizer.vocabulary)
    assert result.columns == ["doc_id", "text", "n_tokens", "ids", "decoded"]
    rows = result.collect()
    expected = reference_token_ids(library, texts)
    assert [
        np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids for row in rows
    ] == expected
    assert [(row.n_tokens, row.decoded) for row in rows] == [
        (len(ids), t or "") for ids, t in zip(expected, texts)
    ]


def test_decoding_invalid_token_sequences_matches_reference(spark, tokenizer, library):
    rng = random.Random(2)
    sequences = [rng.choices(range(256), k=12) for _ in range(200)] + [
        [50256, 99_999, 15],
        [],
    ]
    ids_df = make_df(
        spark, [[ids] for ids in [*sequences, None, [15, None, -1]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [row.decoded for row in decode(ids_df, tokenizer.vocabulary).collect()] == [
        *expected,
        "",
        "0",
    ]


def test_tokenizer_compiled_from_empty_corpus_matches_reference(spark, library):
    compiled = compile_tokenizer(make_df(spark, []), tokenizer_path())
    assert encode(make_df(spark, []), compiled).collect() == []
    assert (
        decode(make_df(spark, [], "ids array<int>"), compiled.vocabulary).collect()
        == []
    )
    invalid_utf8_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert [
        encode(invalid_utf8_df, compiled, keep=[]).first().ids
    ] == reference_token_ids(library, ["a\ufffdb"])


def test_lexicon_keeps_most_frequent_words_and_excludes_ties_across_cutoff(spark):
    compiled = compile_tokenizer(
        make_df(spark, [(1, " a" * 4 + " b" * 3 + " c d" * 2)]), tokenizer_path(), 3
    )
    words = Ragged.of_bytes(pa.array([" a", " b", " c", " d", "<|endoftext|>"]))
    _, in_lexicon = Lexicon.open(SparkFiles.get(compiled.lexicon_file)).look_up(words)
    assert in_lexicon.tolist() == [True, True, False, False, True]


def test_lexicon_lookup_matches_only_compiled_entries(tmp_path):
    rng = random.Random(3)
    words = sorted(
        {bytes(rng.choices(b"\0ab\xff", k=rng.randint(0, 5))) for _ in range(900)}
    )
    entries = {word: rng.choices(range(3), k=rng.randint(0, 3)) for word in words[::2]}
    ids, in_lexicon = make_lexicon(tmp_path, entries).look_up(
        Ragged.of_bytes(pa.array(words))
    )
    assert in_lexicon.tolist() == [word in entries for word in words]
    assert ids.to_lists().to_pylist() == [entries.get(word, []) for word in words]


def test_words_with_common_suffix_share_arcs(tmp_path):
    lexicon = make_lexicon(
        tmp_path,
        {bytes([first_byte]) + b"ing": [first_byte, 7] for first_byte in range(200)},
    )
    # One arc per first byte, four for the shared suffix, and one final arc.
    assert len(lexicon.keys) == 200 + 4 + 1


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
