"""Streaming tests on synthetic data, covering multiple micro-batches, restarts and batch replay."""

from functools import partial
from pathlib import Path

import pytest

from peerlens.ingest.loader import raw_table
from peerlens.ml.scores import high_cost_labels
from peerlens.sources.committed_table import CommittedTable
from peerlens.sources.inputs import read_input, stream_input
from peerlens.streaming import layers, providers, scores
from tests.builders import (
    LandedFile,
    make_peer_group,
    make_raw_line,
    unreadable,
    write_input,
    write_landed_files,
)
from tests.compare import assert_same_table, run_sql_definition

BATCHES = [
    [
        *make_peer_group([*range(1, 30), 1000]),
        *make_peer_group(range(1, 30), "Allergy"),
        *make_peer_group(range(1, 31), year=2022),
    ],
    # A late-arriving line changes a provider's specialty, so one peer group drops below 30 members and the other reaches 30.
    [
        make_raw_line("Cardiology-3", rndrng_prvdr_type="Allergy"),
        make_raw_line("silent", payment=None, tot_benes=None),
    ],
    [
        make_raw_line("Allergy-28", payment=0, hcpcs_cd="J1", tot_benes="900"),
        *[make_raw_line("silent", payment=None)] * 2,
    ],
]


@pytest.fixture
def arrivals(tmp_path):
    return tmp_path / "input"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def uncommit_last_batch(table_path):
    """Delete the latest checkpoint commit to simulate a crash after a write, so the next run replays the batch."""
    commits_dir = Path(table_path, "_checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_cleaned_lines_are_appended_exactly_once(spark, arrivals, path):
    for lines in BATCHES:
        write_input(arrivals, "raw_service_lines", lines)
        layers.start_cleaning_stream(
            stream_input(spark, str(arrivals), "raw_service_lines"), path
        ).awaitTermination()
        uncommit_last_batch(path)
    expected = run_sql_definition("service_lines", str(arrivals))
    assert_same_table(spark.read.parquet(path).select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("open_table", "start", "definition"),
    [
        (providers.totals_table, providers.total_continuously, "provider_totals"),
        (providers.outliers_table, providers.flag_continuously, "provider_outliers"),
    ],
)
def test_target_table_is_up_to_date_after_each_batch(
    spark, arrivals, path, open_table, start, definition
):
    table = open_table(spark, path)
    for lines in [*BATCHES, []]:
        write_input(arrivals, "raw_service_lines", lines)
        start(
            stream_input(spark, str(arrivals), "raw_service_lines"), table
        ).awaitTermination()
        assert_same_table(
            table.read().drop("provider_bucket"),
            run_sql_definition(definition, str(arrivals)),
        )
        uncommit_last_batch(path)


@pytest.mark.parametrize(
    ("open_table", "start", "definition"),
    [
        (providers.totals_table, providers.total_continuously, "provider_totals"),
        (providers.outliers_table, providers.flag_continuously, "provider_outliers"),
    ],
)
def test_restart_after_mid_batch_failure_does_not_double_count(
    spark, arrivals, path, open_table, start, definition
):
    table = open_table(spark, path)
    original_commit = CommittedTable.commit

    def fail_before_second_commit(self, after, *args):
        if self.path == path and after.number == 0:
            raise RuntimeError("stopped")
        original_commit(self, after, *args)

    for lines in BATCHES:
        write_input(arrivals, "raw_service_lines", lines)
    stream_df = stream_input(
        spark, str(arrivals), "raw_service_lines", files_per_batch=1
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(CommittedTable, "commit", fail_before_second_commit)
        start(stream_df, table).awaitTermination()
    start(stream_df, table).awaitTermination()
    assert_same_table(
        table.read().drop("provider_bucket"),
        run_sql_definition(definition, str(arrivals)),
    )


@pytest.mark.parametrize(
    ("open_table", "start", "definition", "needed"),
    [
        (
            providers.totals_table,
            providers.total_continuously,
            "provider_totals",
            "=2022/provider_bucket={}/",
        ),
        (
            providers.outliers_table,
            providers.flag_continuously,
            "provider_outliers",
            "=2022/",
        ),
    ],
)
def test_single_row_batch_reads_only_affected_partitions(
    spark, arrivals, path, open_table, start, definition, needed
):
    table, (bucket,) = (
        open_table(spark, path),
        spark.sql("SELECT pmod(hash('Cardiology-5'), 16)").first(),
    )
    write_input(arrivals, "raw_service_lines", BATCHES[0])
    start(
        stream_input(spark, str(arrivals), "raw_service_lines"), table
    ).awaitTermination()
    write_input(
        arrivals, "raw_service_lines", [make_raw_line("Cardiology-5", 2022, 900)]
    )
    with unreadable(
        file
        for file in Path(path).rglob("*.parquet")
        if needed.format(bucket) not in str(file)
    ):
        start(
            stream_input(spark, str(arrivals), "raw_service_lines"), table
        ).awaitTermination()
    assert_same_table(
        table.read().drop("provider_bucket"),
        run_sql_definition(definition, str(arrivals)),
    )


def test_load_stream_handles_out_of_order_deliveries(spark, arrivals, path):
    raw = raw_table(spark, path)
    read_lines = partial(read_input, spark, str(arrivals), "delivery_lines")
    for landed_files in [
        [
            LandedFile(5, "a.csv", [make_raw_line("newest")]),
            LandedFile(6, "emptied.csv"),
            LandedFile(1, "c.csv", [make_raw_line("old")]),
        ],
        [
            LandedFile(2, "a.csv", [make_raw_line("late")]),
            LandedFile(3, "emptied.csv", [make_raw_line("late")]),
        ],
        [
            LandedFile(8, "a.csv", ["cut,off"]),
            LandedFile(9, "c.csv", [make_raw_line("same instant")] * 2, hour=1),
        ],
    ]:
        write_landed_files(arrivals, *landed_files)
        layers.start_load_stream(
            stream_input(spark, str(arrivals), "deliveries"), read_lines, raw
        ).awaitTermination()
        assert_same_table(
            raw.read().drop("ingested_at"),
            run_sql_definition("loaded_rows", str(arrivals)),
        )
        uncommit_last_batch(path)
