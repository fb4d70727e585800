"""Load deliveries into the raw table, replacing each file's rows with its latest valid version.

A load makes a single pass over the lines with no shuffle. It validates them, writes valid lines to one partition per
delivery, and counts valid and invalid lines in the same pass. The counts determine which partitions are committed.
"""

import logging
import time
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from peerlens.functions.expressions import aliased_columns
from peerlens.ingest.deliveries import Deliveries, parse, with_faults, with_header_facts
from peerlens.operators.combine import full_outer_join_all
from peerlens.sources.committed_table import Commit, CommittedTable
from peerlens.sources.inputs import create_local_df
from peerlens.sources.schemas import RAW_SCHEMA
from peerlens.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)

STORED_SCHEMA = f"{RAW_SCHEMA}, delivery_id bigint"
# File-level metadata joined to each line.
LINE_METADATA_SCHEMA = (
    "delivery_id bigint, source_year int, source_file string, vintage string, "
    "field_count int, positions array<int>, pattern string, is_due boolean, slot int"
)
REPORT_SCHEMA = (
    "delivery_id bigint, source_file string, source_year int, status string, data_lines bigint, bad_lines bigint, "
    "unchanged boolean, loaded boolean, rows_loaded bigint, seconds double"
)
LOG_FORMAT = "%(source_file)s (%(source_year)d): %(status)s, %(rows_loaded)d rows loaded, %(seconds).1f s"


@dataclass(frozen=True)
class LoadedFile:
    """Commit metadata for the delivery that supplied a file's current rows in the raw table.

    `folder` is None if the delivery had no rows. `landed_at` is in microseconds. It and `sha256` are None if unknown.
    """

    delivery_id: int
    years: list[int]
    folder: str | None
    landed_at: int | None = None
    sha256: str | None = None

    def precedes(self, file: Row) -> bool:
        return self.landed_at is None or (self.landed_at, self.delivery_id) < (
            file.landed_at,
            file.delivery_id,
        )

    def has_content_of(self, file: Row) -> bool:
        return file.sha256 is not None and (self.sha256, self.years) == (
            file.sha256,
            [file.source_year],
        )


NEVER_LOADED = LoadedFile(0, [], None)


def raw_table(spark: SparkSession, path: str) -> CommittedTable:
    """Open the raw table at `path`. It has the raw schema plus `delivery_id`, and is partitioned by delivery and year."""
    return CommittedTable(spark, path, ["delivery_id", "source_year"])


def loaded_files(commit: Commit) -> dict[str, LoadedFile]:
    """Return the metadata of every `source_file` ever loaded into the raw table, including cleared files."""
    return {name: LoadedFile(**metadata) for name, metadata in commit.notes.items()}


def create_if_absent(raw: CommittedTable, seed_df: DataFrame | None = None) -> None:
    """Create the raw table if it does not exist, optionally seeding it with externally loaded rows.

    Seed files have no delivery, so they get synthetic delivery ids counting down from -1.
    """
    if raw.exists():
        return
    seed_files = {}
    if seed_df is not None:
        by_file = (
            seed_df.select("source_file", "source_year")
            .distinct()
            .groupBy("source_file")
        )
        files = list(
            enumerate(
                sorted(
                    by_file.agg(
                        *aliased_columns(years="sort_array(collect_list(source_year))")
                    ).collect()
                ),
                1,
            )
        )
        ids = create_local_df(
            raw.spark,
            [(name, -n) for n, (name, _) in files],
            "source_file string, delivery_id bigint",
        )
        folder = raw.write(seed_df.join(ids.hint("broadcast"), "source_file"))
        seed_files = {
            name: LoadedFile(-n, years, f"{folder}/delivery_id={-n}")
            for n, (name, years) in files
        }
    _commit(raw, Commit(), seed_files)


def load(
    raw: CommittedTable,
    deliveries: Deliveries,
    only_newer: bool = False,
    force: bool = False,
) -> DataFrame:
    """Atomically replace each file's rows with those of its latest accepted delivery.

    This is equivalent to loading the deliveries sequentially. With `only_newer`, a delivery is skipped if the table
    already contains it or a later one, which makes duplicate and out-of-order deliveries safe. A delivery with a
    `sha256` is also skipped, and marked `unchanged`, if its checksum and year match the previously loaded version,
    unless `force` is set.

    Returns one row per delivery: its `status`, whether it was `unchanged` or `loaded`, `rows_loaded`, and the total
    load duration in `seconds`. `data_lines` and `bad_lines` are null if its lines did not need to be scanned.
    """
    start_time = time.monotonic()
    base_commit = raw.last_commit()
    files = _collect_in_landing_order(deliveries.files)
    committed_files = loaded_files(base_commit)
    previous = {
        file.delivery_id: committed_files.get(file.source_file, NEVER_LOADED)
        for file in files
    }
    candidates = [
        file
        for file in files
        if file.header_ok
        and (not only_newer or previous[file.delivery_id].precedes(file))
    ]
    changed_names = {
        file.source_file
        for file in files
        if force or not previous[file.delivery_id].has_content_of(file)
    }
    to_scan = {
        file.delivery_id: file
        for file in files
        if file.header_ok and file.source_file in changed_names
    }
    folder, line_counts, error_counts = (
        _validate_and_write(raw, deliveries, to_scan, candidates)
        if to_scan
        else (None, Counter(), Counter())
    )

    current_files = dict(committed_files)
    unchanged_ids = set()
    loaded_id_by_file = {}
    for file in (file for file in candidates if not error_counts[file.delivery_id]):
        if not force and current_files.get(
            file.source_file, NEVER_LOADED
        ).has_content_of(file):
            unchanged_ids.add(file.delivery_id)
            continue
        partition_dir = (
            f"{folder}/delivery_id={file.delivery_id}"
            if line_counts[file.delivery_id]
            else None
        )
        current_files[file.source_file] = LoadedFile(
            file.delivery_id,
            [file.source_year],
            partition_dir,
            file.landed_at,
            file.sha256,
        )
        loaded_id_by_file[file.source_file] = file.delivery_id
    if loaded_id_by_file or base_commit.number < 0:
        _commit(raw, base_commit, current_files)

    def build_report_entry(file: Row, delivery_id: int) -> dict[str, object]:
        is_loaded = loaded_id_by_file.get(file.source_file) == delivery_id
        counts = (
            {
                "data_lines": line_counts[delivery_id],
                "bad_lines": error_counts[delivery_id],
            }
            if delivery_id in to_scan
            else {}
        )
        outcome = {
            "unchanged": delivery_id in unchanged_ids,
            "loaded": is_loaded,
            "rows_loaded": line_counts[delivery_id] * is_loaded,
        }
        return {
            **file.asDict(),
            "status": _get_load_status(file, error_counts[delivery_id]),
            **counts,
            **outcome,
            "seconds": elapsed,
        }

    elapsed = round(time.monotonic() - start_time, 3)
    report = [build_report_entry(file, file.delivery_id) for file in files]
    for entry in report:
        log.info(LOG_FORMAT, entry)
    return create_local_df(raw.spark, report, REPORT_SCHEMA)


def reload_files(raw: CommittedTable, deliveries: Deliveries) -> DataFrame:
    """Load deliveries into an existing table and report each file's outcome and stored row counts before and after."""
    create_if_absent(raw)
    before_df = raw.read()
    report = load(raw, deliveries)
    file_stats = full_outer_join_all(
        [
            before_df.groupBy("source_file").count().toDF("source_file", "before"),
            raw.read().groupBy("source_file").count().toDF("source_file", "after"),
            report.selectExpr(
                "source_file",
                "true AS delivered",
                "if(loaded, delivery_id, NULL) AS delivery_id",
            ),
        ],
        ["source_file"],
    )
    return file_stats.selectExpr(
        "source_file",
        """CASE WHEN delivered IS NULL THEN 'untouched'
                WHEN delivery_id IS NULL THEN 'rejected'
                WHEN before IS NULL THEN 'added'
                WHEN after IS NULL THEN 'cleared'
                ELSE 'replaced' END AS outcome""",
        "delivery_id",
        "coalesce(before, 0) AS rows_before",
        "coalesce(after, 0) AS rows_after",
    )


def preview_load(raw_df: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Return `raw_df` as it would be after loading the deliveries. Only the delivered rows are staged in scratch storage."""
    staging = raw_table(raw_df.sparkSession, create_scratch_dir(raw_df.sparkSession))
    unchanged_df = raw_df.join(
        load(staging, deliveries).where("loaded").select("source_file"),
        "source_file",
        "left_anti",
    )
    return staging.read().drop("delivery_id").unionByName(unchanged_df)


def _collect_in_landing_order(files: DataFrame) -> list[Row]:
    """Collect one row of header metadata per delivery, in landing order. This scales like Spark's own file listing."""
    checksum_expr = "sha256" if "sha256" in files.columns else "string(NULL)"
    metadata_df = with_header_facts(files).selectExpr(
        *(
            "delivery_id",
            "source_year",
            "source_file",
            "vintage",
            "field_count",
            "positions",
            "pattern",
            "header_ok",
        ),
        "header_line IS NOT NULL AS has_header",
        "unix_micros(landed_at) AS landed_at",
        f"{checksum_expr} AS sha256",
    )
    return sorted(
        metadata_df.collect(), key=lambda file: (file.landed_at, file.delivery_id)
    )


def _validate_and_write(
    raw: CommittedTable,
    deliveries: Deliveries,
    files: Mapping[int, Row],
    candidates: Sequence[Row],
) -> tuple[str, Counter, Counter]:
    """Write the valid lines of `candidates`. Return the output folder and the total and invalid line counts per delivery.

    Observations do not support grouping, so lines are counted with a frequent-items sketch, using one slot per delivery
    for valid lines and one for invalid lines. The sketch fits every slot, so counts are exact; `count(*)` verifies this.
    """
    spark = deliveries.lines.sparkSession
    ids = list(files)
    candidate_ids = {file.delivery_id for file in candidates}
    metadata = [
        files[delivery_id].asDict()
        | {"is_due": delivery_id in candidate_ids, "slot": 2 * i}
        for i, delivery_id in enumerate(ids)
    ]
    num_slots = 2 * len(ids)
    observation = Observation()
    validated = with_faults(
        deliveries.lines_of(ids),
        create_local_df(spark, metadata, LINE_METADATA_SCHEMA).hint("broadcast"),
    ).observe(
        observation,
        *aliased_columns(
            tally=f"approx_top_k(slot + int(bad), {num_slots}, {num_slots + 8})",
            total="count(*)",
        ),
    )
    folder = raw.write(
        parse(
            validated.where("is_due AND NOT bad"),
            max(file.field_count for file in files.values()),
        )
    )
    line_counts, error_counts = Counter(), Counter()
    for slot, count in observation.get["tally"]:
        line_counts[ids[slot // 2]] += count
        error_counts[ids[slot // 2]] += count * (slot % 2)
    if line_counts.total() != observation.get["total"]:
        raise RuntimeError(
            "the lines counted per delivery do not add up to the lines read"
        )
    return folder, line_counts, error_counts


def _get_load_status(file: Row, error_count: int) -> str:
    if not file.header_ok:
        return "bad_header" if file.has_header else "no_header"
    return "bad_lines" if error_count else "ok"


def _commit(
    raw: CommittedTable, base_commit: Commit, files: Mapping[str, LoadedFile]
) -> None:
    folders = [file.folder for file in files.values() if file.folder]
    raw.commit(
        base_commit,
        STORED_SCHEMA,
        folders,
        {name: asdict(file) for name, file in files.items()},
    )
