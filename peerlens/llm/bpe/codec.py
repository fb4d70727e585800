"""BPE encoding and decoding for DataFrame text columns.

Word frequencies are computed on the cluster. A bounded number of the most frequent words are encoded once and compiled
into a lexicon file that each executor memory-maps. During encoding, BPE merges run only for words missing from the
lexicon, so it affects performance but never the token ids.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.arrays import Ragged, chunks
from peerlens.llm.bpe.lexicon import Lexicon, compile_lexicon
from peerlens.llm.bpe.splitting import (
    PreTokenizer,
    compile_special_token_pattern,
    character_kinds,
)
from peerlens.llm.bpe.vocabulary import Vocabulary
from peerlens.llm.frames import map_texts, quoted, store, workspace
from peerlens.sources import filesystem
from peerlens.sources.scratch import create_scratch_dir

MAX_LEXICON_WORD_LENGTH = 32


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer backed by a vocabulary and a lexicon file distributed to this application's executors."""

    vocabulary: Vocabulary
    splitter: PreTokenizer
    lexicon_file: str

    def encode(self, texts: pa.Array) -> Ragged:
        words, text_offsets = self.splitter.split(Ragged.of_bytes(texts))
        dict_encoded = words.to_binary().dictionary_encode()
        distinct_words = Ragged.of_bytes(dict_encoded.dictionary)
        lexicon_ids, in_lexicon = Lexicon.open(
            SparkFiles.get(self.lexicon_file)
        ).look_up(distinct_words)
        missing_rows = np.flatnonzero(~in_lexicon)
        merged_ids = self.vocabulary.merge(distinct_words.take(missing_rows))
        row_ids = np.concatenate(
            [lexicon_ids.owners(), missing_rows[merged_ids.owners()]]
        )
        ids_by_word = Ragged.gather(
            row_ids,
            np.concatenate([lexicon_ids.values, merged_ids.values]),
            len(distinct_words),
        )
        ids = ids_by_word.take(dict_encoded.indices.to_numpy())
        return Ragged(ids.values, ids.offsets[text_offsets])


def compile_tokenizer(
    docs: DataFrame, path: str, lexicon_words: int = 100_000, text_col: str = "text"
) -> Tokenizer:
    """Load the `tokenizer.json` at `path` and compile a lexicon from `docs`, which may be empty.

    The lexicon contains the special tokens and up to `lexicon_words` of the most frequent words that occur more than
    once. Words with equal frequency are included or excluded together. Texts outside `docs` are still encoded exactly.
    """
    vocabulary = Vocabulary.from_file(path)
    splitter = PreTokenizer(
        character_kinds(), compile_special_token_pattern(vocabulary.special_ids)
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words, _ = splitter.split(Ragged.of_bytes(chunk.column(0)))
            counts = pa.record_batch(
                words.to_binary().value_counts().flatten(), ["word", "n"]
            )
            yield counts.filter(
                pc.less_equal(pc.binary_length(counts["word"]), MAX_LEXICON_WORD_LENGTH)
            )

    counts = docs.selectExpr(f"{_valid_utf8_sql(text_col)} AS text").mapInArrow(
        count_words, "word binary, n long"
    )
    words = _most_frequent_words(
        counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), lexicon_words
    )
    ids = vocabulary.merge(Ragged.of_bytes(words)).to_lists()
    special_entries = {
        token_bytes: [token_id]
        for token_bytes, token_id in vocabulary.special_ids.items()
    }
    lexicon_bytes = compile_lexicon(
        dict(zip(words.to_pylist(), ids.to_pylist())) | special_entries
    )

    spark = docs.sparkSession
    filename = f"lexicon-{uuid.uuid4().hex}.fst"
    lexicon_path = f"{create_scratch_dir(spark)}/{filename}"
    filesystem.write_bytes(spark, lexicon_path, lexicon_bytes)
    spark.sparkContext.addFile(filesystem.file_uri(spark, lexicon_path))
    return Tokenizer(vocabulary, splitter, filename)


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    with_decoded: bool = False,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize `text_col` and return the `keep` columns (all by default) plus `n_tokens` and `ids`.

    `ids` is an integer array or, with `packed`, a binary value of little-endian 32-bit integers. `with_decoded` adds
    a `decoded` column with the round-tripped text. No special tokens are added, but any present in the text map to
    their ids. Null and empty texts produce no tokens, invalid UTF-8 is replaced with U+FFFD, and long texts and words
    are not truncated. Duplicate rows are preserved, empty input produces empty output, and the new columns overwrite
    input columns of the same name.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        encoded = (
            Ragged(ids.values.astype("<u4"), ids.offsets).to_binary()
            if packed
            else ids.to_lists()
        )
        return [
            pa.array(ids.lengths),
            encoded,
            *([_decode_utf8(tokenizer.vocabulary.spell(ids))] if with_decoded else []),
        ]

    schema = f"n_tokens long, ids {'binary' if packed else 'array<int>'}{', decoded string' if with_decoded else ''}"
    return map_texts(docs, [_valid_utf8_sql(text_col)], encode_batch, schema, keep)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode array or packed token ids and return the `keep` columns (all by default) plus `decoded`.

    Special tokens are included in the text. A null value decodes to an empty string, null and unknown ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD. Long sequences are not truncated, duplicate rows are preserved, and empty
    input produces empty output. An existing `decoded` column is overwritten.
    """

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(ids.type):
            return [_decode_utf8(vocabulary.spell(Ragged.of_lists(ids)))]
        packed_ids = Ragged.of_bytes(ids)
        if np.any(packed_ids.offsets % 4):
            raise ValueError("Packed ids take four bytes each.")
        return [
            _decode_utf8(
                vocabulary.spell(
                    Ragged(packed_ids.values.view("<u4"), packed_ids.offsets // 4)
                )
            )
        ]

    return map_texts(df, [quoted(ids_col)], decode_batch, "decoded string", keep)


def _most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Array:
    """Return at most `limit` words using a frequency cutoff, since a top-k would fetch k words from every task."""
    with workspace():
        word_counts = store(word_counts)
        histogram = (
            word_counts.groupBy("n").count().orderBy(F.desc("n")).limit(limit).collect()
        )
        running_totals = accumulate(n_words for _, n_words in histogram)
        included_counts = [
            count
            for (count, _), n_words in zip(histogram, running_totals)
            if n_words <= limit
        ]
        return (
            word_counts.where(
                f"n >= {included_counts[-1]}" if included_counts else "false"
            )
            .toArrow()["word"]
            .combine_chunks()
        )


def _valid_utf8_sql(text_col: str) -> str:
    return f"make_valid_utf8({quoted(text_col)})"


def _decode_utf8(text_bytes: Ragged) -> pa.Array:
    return pa.array(
        [raw.decode(errors="replace") for raw in text_bytes.to_binary().to_pylist()],
        pa.string(),
    )
