"""Read CSV records with multiline quoted fields while keeping large files splittable.

Spark's multiline CSV reader uses one task per file because a split cannot tell whether it starts inside a quoted
field. A split starts inside quotes exactly when an odd number of quotes precede it, so the first scan counts quotes
per split, a running sum gives each split's initial state, and a second scan assembles lines into records. Only
records that cross a split boundary are shuffled.
"""

from collections.abc import Callable, Collection, Container, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from peerlens.functions.expressions import aliased_columns, over
from peerlens.sources.file_scans import StoredFile, scan_splits
from peerlens.sources.scratch import materialize

# An unbalanced quote turns the rest of a file into one record. Cap the size so a single task never buffers all of it.
MAX_RECORD_BYTES = 64 << 20
OPEN_QUOTE = """'"'"""

FRAGMENT_SCHEMA = (
    "uri string, split bigint, place bigint, text binary, is_whole boolean"
)


def read_records(
    spark: SparkSession,
    files: Collection[StoredFile],
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read CSV records using the `scan_splits` schema, assigning each record to the split where it starts.

    An unquoted LF or CRLF terminates a record and is stripped. Line breaks inside quotes are preserved exactly.
    Records larger than `max_record_bytes` are replaced with one unbalanced quote so they are treated as malformed.
    """
    lines = scan_splits(spark, files, lineSep="\n")
    splits_in_quotes = spark.sparkContext.broadcast(
        _find_splits_starting_in_quotes(lines)
    )
    arrow_input = lines.selectExpr(
        "if(place = 0, uri, NULL) AS uri", "split", "binary(line_text) AS line"
    )
    fragments = materialize(
        arrow_input.mapInArrow(
            _make_record_assembler(splits_in_quotes, max_record_bytes), FRAGMENT_SCHEMA
        )
    )
    complete_records = fragments.where("is_whole").selectExpr(
        "uri", "split", "place", "string(text) AS text"
    )
    strip_cr_expr = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    return complete_records.union(
        _merge_fragments(fragments.where("NOT is_whole"), max_record_bytes)
    ).selectExpr(
        "uri", "split", "place", f"coalesce({strip_cr_expr}, {OPEN_QUOTE}) AS line_text"
    )


def _find_splits_starting_in_quotes(lines: DataFrame) -> Container[tuple[str, int]]:
    """Collect the splits that start inside quotes. Like the scan plan, the result has at most one entry per split."""
    quote_count_expr = (
        f"sum(octet_length(line_text) - octet_length(replace(line_text, {OPEN_QUOTE})))"
    )
    quote_counts = lines.groupBy("uri", "split").agg(
        *aliased_columns(quotes=quote_count_expr)
    )
    running_counts = quote_counts.selectExpr(
        "uri", "split", f"sum(quotes) {over(['uri'], 'split')} - quotes AS before"
    )
    return {
        (row.uri, row.split) for row in running_counts.where("before % 2 = 1").collect()
    }


def _make_record_assembler(splits_in_quotes: Broadcast, max_bytes: int) -> Callable:
    """Build a `mapInArrow` function that assembles each split's lines into `FRAGMENT_SCHEMA` rows.

    A fragment that continues a record from an earlier split has `place` -1.
    """

    def assemble_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_batch(texts: pa.Array, is_terminated: bool) -> pa.RecordBatch:
            positions = position + np.arange(len(texts))
            columns = [
                *(pa.repeat(value, len(texts)) for value in split_key),
                positions,
                texts,
                is_terminated & (positions >= 0),
            ]
            return pa.record_batch(
                columns, ["uri", "split", "place", "text", "is_whole"]
            )

        split_key, pending = None, ()
        for batch in batches:
            lines = batch["line"]
            if split_key is None:
                split_key, pending = (
                    batch["uri"][0].as_py(),
                    batch["split"][0].as_py(),
                ), lines[:0]
                quotes_before = int(split_key in splits_in_quotes.value)
                position = -quotes_before
            quote_counts = quotes_before + np.cumsum(
                pc.count_substring(lines, '"').to_numpy()
            )
            ends = len(pending) + 1 + np.flatnonzero(quote_counts % 2 == 0)
            offsets = np.unique(np.r_[0, ends, len(pending) + len(lines)]).astype(
                np.int32
            )
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, pa.concat_arrays([pending, lines])),
                b"\n",
            )
            texts = pc.if_else(
                pc.greater(pc.binary_length(texts), max_bytes), None, texts
            )
            yield build_batch(texts[: len(ends)], True)
            pending, position, quotes_before = (
                texts[len(ends) :],
                position + len(ends),
                quote_counts[-1],
            )
        if len(pending):
            yield build_batch(pending, False)

    def slice_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        split_number = 0
        for batch in batches:
            is_split_start = batch["uri"].is_valid().to_numpy(zero_copy_only=False)
            for start, stop in pairwise(
                np.unique([0, *np.flatnonzero(is_split_start), len(batch)]).tolist()
            ):
                split_number += int(is_split_start[start])
                yield split_number, batch[start:stop]

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, split_batches in groupby(slice_by_split(batches), itemgetter(0)):
            yield from assemble_split(map(itemgetter(1), split_batches))

    return assemble_partition


def _merge_fragments(fragments: DataFrame, max_bytes: int) -> DataFrame:
    """Reassemble records that span splits.

    Each fragment belongs to the most recently started record. Records larger than `max_bytes` get a null `text`.
    """
    record_start_expr = f"last(if(place >= 0, struct(split, place), NULL), true) {over(['uri'], 'split, place')}"
    record_size_expr = (
        f"sum(coalesce(length(text), {max_bytes + 1}L)) {over(['uri', 'begun'])}"
    )
    sorted_texts_expr = "sort_array(collect_list(struct(split, string(text) AS text)) FILTER (WHERE fits)).text"
    return (
        fragments.selectExpr("*", f"{record_start_expr} AS begun")
        .selectExpr("*", f"{record_size_expr} <= {max_bytes} AS fits")
        .groupBy("uri", "begun", "fits")
        .agg(*aliased_columns(text=rf"array_join({sorted_texts_expr}, '\n')"))
        .selectExpr("uri", "begun.split", "begun.place", "if(fits, text, NULL) AS text")
    )
