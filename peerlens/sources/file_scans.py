"""Multi-file scans in which each task reads either one file split or several small files.

A scan keeps the split settings of the session that created it, wherever it is used later. Each scan therefore gets its
own session, so neither the caller's settings nor concurrent jobs can change how splits are assigned to tasks.
"""

import codecs
import posixpath
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from peerlens.functions.expressions import literal
from peerlens.session import clone_session
from peerlens.sources import filesystem

# File extensions that Spark automatically decompresses when reading text.
COMPRESSED_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
MIN_SPLIT_BYTES, NEVER_SPLIT = 4 << 20, 1 << 42
# The lower 33 bits of the generated ID hold the row index within the partition.
ROW_INDEX_IN_PARTITION = "monotonically_increasing_id() % shiftleft(1L, 33)"


@dataclass(frozen=True)
class StoredFile:
    """A file's fully qualified `path`, its `uri` as reported by scans, and its `size` in bytes."""

    path: str
    uri: str
    size: int

    @property
    def is_compressed(self) -> bool:
        return self.path.lower().endswith(COMPRESSED_EXTENSIONS)


def resolve_files(spark: SparkSession, paths: Sequence[str]) -> list[StoredFile]:
    """Resolve paths to files with a distributed listing. Raises on missing paths, directories and hidden files."""
    qualify = cache(partial(filesystem.qualified, spark))
    full_paths = [
        posixpath.join(qualify(folder or "."), name)
        for folder, name in map(posixpath.split, paths)
    ]
    if hidden_paths := [
        path for path in full_paths if posixpath.basename(path).startswith(("_", "."))
    ]:
        raise ValueError(
            f"Spark does not read names that begin with _ or .: {', '.join(hidden_paths)}"
        )
    listing_df = _load_paths(
        _listing_session(spark), "binaryFile", full_paths
    ).selectExpr("path", "_metadata.file_path", "length")
    files_by_path = {row.path: StoredFile(*row) for row in listing_df.collect()}
    # The listing omits empty files.
    for path in set(full_paths) - files_by_path.keys():
        if filesystem.is_directory(spark, path):
            raise IsADirectoryError(path)
        if filesystem.size(spark, path):
            raise OSError(f"Spark does not list {path}")
        files_by_path[path] = StoredFile(path, path, 0)
    return [files_by_path[path] for path in full_paths]


def find_small_files(
    spark: SparkSession, files: Collection[StoredFile]
) -> set[StoredFile]:
    """Return the uncompressed files too small to be split or to justify the startup cost of a dedicated task."""
    max_bytes = min(MIN_SPLIT_BYTES, _max_partition_bytes(spark))
    return {file for file in files if file.size <= max_bytes and not file.is_compressed}


def scan_splits(
    spark: SparkSession, files: Collection[StoredFile], **options: str
) -> DataFrame:
    """Return one row per line: `uri`, `split` (byte offset), `place` (zero-based index in the split) and `line_text`.

    Splits are sized as Spark would size them. Only files from `find_small_files` share a task, which reads them in turn.
    """
    bytes_per_core = (
        sum(file.size for file in files) // spark.sparkContext.defaultParallelism
    )
    split_bytes = min(_max_partition_bytes(spark), max(bytes_per_core, MIN_SPLIT_BYTES))
    small_files = find_small_files(spark, files)
    lines_df = _scan_lines(
        spark, [file for file in files if file not in small_files], split_bytes, options
    )
    return (
        lines_df.union(scan_small_files(spark, small_files, options.get("lineSep")))
        if small_files
        else lines_df
    )


def scan_small_files(
    spark: SparkSession, files: Collection[StoredFile], line_sep: str | None = None
) -> DataFrame:
    """Like `scan_splits`, but read small files whole, since a text scan cannot give their per-file line indexes.

    Like a text scan, this strips the byte-order mark and by default splits lines on CR, LF or CRLF. The round trip
    through Latin-1 preserves bytes that are not valid UTF-8.
    """
    bom = f"x'{codecs.BOM_UTF8.hex()}'"
    separator = (line_sep or "\n").encode().decode("latin-1")
    text_expr = f"decode(if(startswith(content, {bom}), substring(content, 4), content), 'ISO-8859-1')"
    if line_sep is None:
        text_expr = rf"replace(replace({text_expr}, '\r\n', '\n'), '\r', '\n')"
    trimmed_expr = f"if(endswith(text, {literal(separator)}), left(text, length(text) - {len(separator)}), text)"
    return (
        scan_contents(spark, files)
        .where(f"content NOT IN (x'', {bom})")
        .selectExpr("uri", f"{text_expr} AS text")
        .selectExpr(
            "uri",
            f"posexplode(split({trimmed_expr}, {literal(re.escape(separator))})) AS (place, line)",
        )
        .selectExpr(
            "uri",
            "0L AS split",
            "bigint(place) AS place",
            "string(encode(line, 'ISO-8859-1')) AS line_text",
        )
    )


def scan_unsplit(
    spark: SparkSession, files: Collection[StoredFile], **options: str
) -> DataFrame:
    """Like `scan_splits`, but with one split per file, so each file is streamed by its own task."""
    return _scan_lines(spark, files, NEVER_SPLIT, options)


def scan_contents(spark: SparkSession, files: Collection[StoredFile]) -> DataFrame:
    """Return each file's `uri` and its raw `content` as a single value, which must fit in task memory."""
    contents_df = _load_paths(
        _listing_session(spark), "binaryFile", [file.path for file in files]
    )
    return contents_df.selectExpr("_metadata.file_path AS uri", "content")


def _max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _scan_lines(
    spark: SparkSession, files: Collection[StoredFile], split_bytes: int, options: dict
) -> DataFrame:
    # Spark packs splits into a partition until it is full. An open cost of a full partition forces one split per task.
    split_settings = dict.fromkeys(
        ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
        str(split_bytes),
    )
    return _load_paths(
        _listing_session(spark, split_settings),
        "text",
        [file.path for file in files],
        options,
    ).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        f"{ROW_INDEX_IN_PARTITION} AS place",
        "value AS line_text",
    )


def _listing_session(spark: SparkSession, settings: dict | None = None) -> SparkSession:
    """Create a session that lists any number of paths in a single job, with one task per core."""
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "0",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    return clone_session(spark, listing_settings | (settings or {}))


def _load_paths(
    spark: SparkSession,
    file_format: str,
    paths: Sequence[str],
    options: dict | None = None,
) -> DataFrame:
    return spark.read.load(
        [filesystem.escape_glob(path) for path in dict.fromkeys(paths)],
        file_format,
        **(options or {}),
    )
