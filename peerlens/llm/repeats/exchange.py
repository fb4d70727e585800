"""Shuffle records by key when there are too many to represent each as a Spark row.

A record is a NumPy struct representing `length` consecutive windows of one text. Tasks pack their records into one
compressed block per bucket, Spark shuffles and groups the blocks as rows, and each bucket is reduced independently.

The bucket count grows with the corpus, but the number of records per task does not. To avoid small blocks, a large
corpus is shuffled in multiple hops, each of which resolves one digit of the bucket id. Unresolved digits come from the
sender's id, which keeps the intermediate buckets as balanced as the final ones.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.llm.arrays import Ragged, chunks, range_coverage_mask, run_offsets
from peerlens.llm.frames import join_results, exclude_columns, store

ROW_KEY_DTYPE = np.dtype("V12")
RECORD_FIELDS = [
    ("key", "u8"),
    ("row_key", ROW_KEY_DTYPE),
    ("start", "i4"),
    ("length", "u2"),
]
RANGE_SCHEMA = "row_key binary, start int, stop int"
SHUFFLE_BLOCK_SCHEMA = "bucket long, parcel binary"
SPANS_TYPE = "array<struct<start: int, stop: int>>"

# Target amount of input text per bucket, independent of the number of shuffle partitions.
TEXT_BYTES_PER_BUCKET = 4 << 20
# Buckets are hash-partitioned, so each partition needs several of them to avoid skew.
MIN_BUCKETS = 256
BUFFER_BYTES = 24 << 20
# Maximum number of blocks produced per buffer or bucket. One hop handles 32 GiB of text, and two handle 256 TiB.
FAN_OUT = 8192


def choose_bucket_count(texts_df: DataFrame) -> int:
    total_bytes = texts_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    return max(math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET), MIN_BUCKETS)


def map_reduce(
    texts_df: DataFrame,
    record_dtype: np.dtype,
    mapper: Callable[[pa.RecordBatch], np.ndarray],
    combiner: Callable[[np.ndarray], Iterable[np.ndarray]],
    reducer: Callable[[np.ndarray], pa.Table],
    n_buckets: int,
    schema: str = RANGE_SCHEMA,
) -> DataFrame:
    """Apply `mapper` to chunks of `text`, `row_key` and any other columns, then `reducer` to each bucket of records.

    `combiner` partially aggregates a task's records before the shuffle, so that a hot key, such as one found in a
    third of all texts, does not overload its bucket. It may yield multiple batches.
    """
    blocks_df = route_records(texts_df, record_dtype, mapper, combiner, n_buckets)
    return blocks_df.groupBy("bucket").applyInArrow(
        lambda bucket: reducer(_unpack_records(bucket, record_dtype)), schema
    )


def route_records(
    texts_df: DataFrame,
    record_dtype: np.dtype,
    mapper: Callable[[pa.RecordBatch], np.ndarray],
    combiner: Callable[[np.ndarray], Iterable[np.ndarray]],
    n_buckets: int,
) -> DataFrame:
    """Return the records for `map_reduce` as `SHUFFLE_BLOCK_SCHEMA` rows, ready for the final shuffle hop."""
    first_stride, *later_strides = hop_strides(n_buckets)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in chain.from_iterable(
            map(combiner, _buffer_arrays(map(mapper, chunks(batches))))
        ):
            sender = xxhash.xxh3_64_intdigest(
                records[:1].tobytes() + records["key"].sum().tobytes()
            )
            yield _pack_records(records, n_buckets, first_stride, sender)

    def add_shuffle_hop(blocks_df: DataFrame, stride: int) -> DataFrame:
        def repartition_bucket(bucket: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [
                    _pack_records(
                        _unpack_records(bucket, record_dtype),
                        n_buckets,
                        stride,
                        bucket["bucket"][0].as_py(),
                    )
                ]
            )

        return blocks_df.groupBy("bucket").applyInArrow(
            repartition_bucket, SHUFFLE_BLOCK_SCHEMA
        )

    # The output of `combiner` depends on row order. Sort so that a retried task produces the same blocks.
    sorted_df = texts_df.select(
        "text", *exclude_columns(texts_df.columns, ["text"])
    ).sortWithinPartitions("row_key")
    return reduce(
        add_shuffle_hop,
        later_strides,
        sorted_df.mapInArrow(map_partition, SHUFFLE_BLOCK_SCHEMA),
    )


def hop_strides(n_buckets: int) -> list[int]:
    """Return each hop's stride: the number of consecutive buckets that it still groups together."""
    n_hops = next(n for n in count(1) if FAN_OUT**n >= n_buckets)
    base = next(base for base in count(1) if base**n_hops >= n_buckets)
    return [base**hop for hop in reversed(range(n_hops))]


def build_window_records(
    record_dtype: np.dtype,
    row_keys: pa.Array,
    texts: Ragged,
    starts: np.ndarray,
    **fields: np.ndarray | int
) -> np.ndarray:
    """Build records for the windows at `starts`, given as offsets into the flattened `texts`."""
    rows = texts.row_at(starts)
    records = np.zeros(len(starts), record_dtype)
    records["row_key"] = Ragged.of_bytes(row_keys).values.view(ROW_KEY_DTYPE).take(rows)
    records["start"] = starts - texts.offsets[rows]
    for name, values in fields.items():
        records[name] = values
    return records


def records_to_ranges(records: np.ndarray) -> pa.Table:
    """Convert records to window ranges with `RANGE_SCHEMA`."""
    row_keys = Ragged(records["row_key"], np.arange(len(records) + 1)).to_binary()
    starts = records["start"].copy()
    return pa.table(
        {"row_key": row_keys, "start": starts, "stop": starts + records["length"]}
    )


def merge_ranges_by_row(
    ranges_df: DataFrame, name: str, **extra_aggs: str
) -> DataFrame:
    """Return one row per `row_key` with the `starts` and `stops` of its ranges, plus any `extra_aggs`.

    Adjacent ranges are merged. Ranges may repeat but must not overlap, so a row has no more ranges than windows.
    """
    aggregated_df = ranges_df.groupBy("row_key").agg(
        *aliased_columns(
            packed="collect_set(shiftleft(bigint(start), 32) + stop)", **extra_aggs
        )
    )
    starts = "transform(packed, x -> int(shiftright(x, 32)))"
    stops = "transform(packed, x -> int(x & 4294967295L))"
    merge_expr = "struct(array_except(starts, stops) AS starts, array_except(stops, starts) AS stops)"
    return aggregated_df.select(
        "*", *aliased_columns(starts=starts, stops=stops)
    ).select("row_key", *aliased_columns(**{name: merge_expr}), *extra_aggs)


def join_ranges(
    docs: DataFrame, candidates_df: DataFrame, false_positives_df: DataFrame, key: str
) -> DataFrame:
    """Join each document to its candidate and false-positive window ranges from `merge_ranges_by_row`."""
    ranges_df = store(candidates_df.join(store(false_positives_df), "row_key", "left"))
    # Avoid a broadcast join: ranges grow with the corpus and are much larger in memory than on disk.
    return join_results(docs, ranges_df.hint("merge"), key)


def range_mask(ranges: pa.Array, texts: Ragged) -> np.ndarray:
    """Return a mask of the positions in `texts` covered by their row's ranges from `merge_ranges_by_row`."""
    starts, stops = (
        bounds.values + texts.offsets[bounds.owners()]
        for bounds in map(Ragged.of_lists, ranges.flatten())
    )
    return range_coverage_mask(starts, stops, len(texts.values))


def window_coverage_mask(starts: np.ndarray, texts: Ragged, width: int) -> Ragged:
    """Return a mask of the positions in `texts` covered by a window that begins where `starts` is true."""
    rows, run_starts, run_stops = Ragged(starts, texts.offsets).true_runs()
    row_offsets = texts.offsets[rows]
    return Ragged(
        range_coverage_mask(
            row_offsets + run_starts, row_offsets + run_stops + width - 1, len(starts)
        ),
        texts.offsets,
    )


def span_lists(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, n_rows: int
) -> pa.Array:
    """Build one `SPANS_TYPE` array per row. The input spans must be sorted by row."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), spans
    )


def _pack_records(
    records: np.ndarray, n_buckets: int, stride: int, sender: int
) -> pa.RecordBatch:
    """Pack one block per non-empty group of `stride` buckets. `sender` selects the target bucket within the group."""
    groups = (records["key"] % n_buckets // stride).astype(
        np.min_scalar_type(n_buckets // stride)
    )
    order = np.argsort(groups, kind="stable")
    blocks = Ragged(records.take(order), run_offsets(groups[order]))
    target_buckets = (
        groups[order[blocks.starts]].astype(np.int64) * stride + sender % stride
    )
    compressed = pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, blocks.to_binary().to_pylist()),
        pa.binary(),
    )
    return pa.record_batch([target_buckets, compressed], ["bucket", "parcel"])


def _unpack_records(bucket: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Decompress a bucket's records in a deterministic order, regardless of block arrival order."""
    blocks = sorted(bucket["parcel"].to_pylist())
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, blocks)), record_dtype
    )


def _buffer_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        n_bytes += array.nbytes
        if n_bytes >= BUFFER_BYTES:
            batch = np.concatenate(buffer)
            buffer = []
            n_bytes = 0
            yield batch
    if n_bytes:
        yield np.concatenate(buffer)
