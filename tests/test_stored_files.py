"""Tests for loading and fingerprinting files on disk. All files, including the malformed ones, are synthetic."""

import codecs
import csv
import gzip
import hashlib
import io
import random
import uuid

import pytest

from peerlens.cli import main
from peerlens.ingest.csv_files import CsvFile, csv_files_in, read_csv_files
from peerlens.ingest.landing import ingest_files
from peerlens.ingest.loader import load
from peerlens.ingest.records import read_records
from peerlens.plans.warehouse import Warehouse
from peerlens.session import using_settings
from peerlens.sources.file_scans import resolve_files, scan_splits, scan_unsplit
from peerlens.sources.schemas import RAW_COLUMNS
from tests.builders import HEADER, csv_line, make_raw_line
from tests.compare import assert_same_rows
from tests.watch import count_jobs, stages

# All combinations of leading BOMs and trailing line endings for each body, including one with invalid UTF-8.
FILE_CONTENTS = [
    bom + body + line_end
    for bom in (b"", codecs.BOM_UTF8, codecs.BOM_UTF8 * 2)
    for body in (b"", b"h", b"h\r\n\ra\n\n\xff\x00\xc3\nb")
    for line_end in (b"", b"\n", b"\r\n", b"\r")
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a ViewFs URI for tmp_path that only this Spark application can resolve."""
    mount_table = f"mount{uuid.uuid4().hex}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def using_split_sizes(spark, split_bytes, lines_per_batch=10_000):
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_batch,
    }
    return using_settings(spark, {key: str(value) for key, value in settings.items()})


def csv_text(records, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def test_job_count_is_independent_of_file_count(spark, tmp_path):
    job_counts = {}
    for num_files in (10, 1000):
        folder, warehouse = tmp_path / f"{num_files}", Warehouse(
            spark, str(tmp_path / f"warehouse{num_files}")
        )
        folder.mkdir()
        for n in range(num_files):
            columns = RAW_COLUMNS[n % 28 :] + RAW_COLUMNS[: n % 28]
            lines = [
                ",".join(columns),
                *[csv_line(make_raw_line(n), columns)] * (n % 3),
                *["cut,off"] * (n % 10 == 7),
            ]
            (folder / f"{n}.csv").write_text("\n".join(lines))
        files, reports = csv_files_in(spark, str(folder), 2023), []
        job_counts[num_files] = count_jobs(
            spark,
            lambda: reports.append(
                ingest_files(warehouse.raw, warehouse.manifest, files)
            ),
        )
        expected = [
            (f"{n}.csv", *(("rejected", 0) if n % 10 == 7 else ("loaded", n % 3)))
            for n in range(num_files)
        ]
        assert_same_rows(
            reports[0].select("source_file", "outcome", "rows_loaded").collect(),
            expected,
        )
        stored_rows = warehouse.raw.read().select("source_file", "rndrng_npi").collect()
        assert_same_rows(
            stored_rows,
            [
                (name, name[:-4])
                for name, _, row_count in expected
                for _ in range(row_count)
            ],
        )
    assert job_counts[10] == job_counts[1000] <= 20


@pytest.mark.parametrize("quoted_line_breaks", [False, True])
def test_small_files_share_tasks(spark, warehouse, tmp_path, quoted_line_breaks):
    num_files = max(5 * spark.sparkContext.defaultParallelism, 40)
    for n in range(num_files):
        (tmp_path / f"{n}.csv").write_text(f"{HEADER}\n{csv_line(make_raw_line(n))}\n")

    def ingest():
        files = csv_files_in(spark, str(tmp_path), 2023)
        ingest_files(
            warehouse.raw,
            warehouse.manifest,
            files,
            quoted_line_breaks=quoted_line_breaks,
        )
        stored_rows = warehouse.raw.read().select("source_file", "rndrng_npi").collect()
        assert_same_rows(stored_rows, [(f"{n}.csv", str(n)) for n in range(num_files)])

    assert max(stage.numTasks for stage in stages(spark, ingest)) <= num_files / 4


@pytest.mark.parametrize("options", [{}, {"lineSep": "\n"}])
def test_split_and_unsplit_scans_match_for_small_files(spark, tmp_path, options):
    for n, content in enumerate(FILE_CONTENTS):
        (tmp_path / f"{n}.csv").write_bytes(content)
    files = resolve_files(spark, list(map(str, tmp_path.iterdir())))
    split_rows, unsplit_rows = (
        scan(spark, files, **options)
        .selectExpr("uri", "split", "place", "hex(line_text)")
        .collect()
        for scan in (scan_splits, scan_unsplit)
    )
    assert sorted(split_rows) == sorted(unsplit_rows)


def test_file_discovery_includes_only_visible_csv_files(spark, tmp_path):
    for name in (
        "b.csv",
        "a.CSV",
        "c.csv.gz",
        "d.csv.partial",
        "notes.txt",
        "_e.csv",
        ".f.csv",
    ):
        (tmp_path / name).write_text("x")
    assert [
        file.path.rpartition("/")[2]
        for file in csv_files_in(spark, str(tmp_path), 2023)
    ] == [
        "a.CSV",
        "b.csv",
        "c.csv.gz",
    ]
    for path, message in [
        ("_e.csv", "does not read"),
        ("absent.csv", "does not exist"),
        ("", str(tmp_path)),
    ]:
        with pytest.raises(Exception, match=message):
            read_csv_files(spark, [CsvFile(str(tmp_path / path), 2023)])


def test_scan_preserves_splits_under_different_session_settings(spark, tmp_path):
    for name in "abc":
        (tmp_path / name).write_text("123456789\n" * 30)
    with using_split_sizes(spark, 100):
        lines_df = scan_splits(
            spark, resolve_files(spark, [str(tmp_path / name) for name in "abc"])
        )
    first_lines_df = spark.range(1).toDF("place").join(lines_df, "place")
    assert (
        sorted(row.split for row in first_lines_df.collect())
        == [0] * 3 + [100] * 3 + [200] * 3
    )


@pytest.mark.parametrize(
    ("split_bytes", "lines_per_batch"),
    [(23, 10_000), (64, 2), (10**6, 1), (10**6, 10_000)],
)
def test_records_are_reassembled_across_split_and_batch_boundaries(
    spark, tmp_path, split_bytes, lines_per_batch
):
    rng, expected = random.Random(split_bytes), []
    for name, line_end in [("a", "\n"), ("b", "\r\n")]:
        fields = [
            "".join(rng.choices([*'é,"\n\\', "\r\n"], k=rng.choice([0, 2, 40])))
            for _ in range(24)
        ]
        records = [
            csv_text([pair], "\r\n")[:-2] for pair in zip(fields[::2], fields[1::2])
        ] + ["", "last"]
        (tmp_path / name).write_bytes(line_end.join(records).encode())
        expected += records
    with using_split_sizes(spark, split_bytes, lines_per_batch):
        records_df = read_records(
            spark, resolve_files(spark, [str(tmp_path / name) for name in "ab"])
        )
    assert [row.line_text for row in sorted(records_df.collect())] == expected


def test_multiline_record_on_split_boundary_loads_only_when_enabled(
    spark, warehouse, tmp_path
):
    descriptions = [
        "one,\ntwo",
        "a:\r\nb",
        '\n"\n',
        "bare\rreturn",
        "\n" * 3000,
        "plain",
    ] * 3
    lines = [
        make_raw_line(n, hcpcs_desc=text, avg_mdcr_stdzd_amt=text)
        for n, text in enumerate(descriptions)
    ]
    header = [*RAW_COLUMNS[:5], "two\nlines", *RAW_COLUMNS[5:]]
    text = csv_text(
        [header, *([line.get(name) for name in header] for line in lines)], "\r\n"
    )
    (tmp_path / "a.csv").write_bytes(codecs.BOM_UTF8 + text.encode())
    files = [CsvFile(str(tmp_path / "a.csv"), 2023)]
    assert (
        ingest_files(warehouse.raw, warehouse.manifest, files).first().outcome
        == "rejected"
    )
    with using_split_sizes(spark, len(codecs.BOM_UTF8) + text.index("one,\n") + 4):
        report_df = ingest_files(
            warehouse.raw, warehouse.manifest, files, quoted_line_breaks=True
        )
    assert report_df.select("outcome", "rows_loaded").first() == ("loaded", len(lines))
    stored_df = warehouse.raw.read().select(
        "rndrng_npi", "hcpcs_desc", "avg_mdcr_stdzd_amt"
    )
    assert_same_rows(
        stored_df.collect(),
        [(str(n), text, text) for n, text in enumerate(descriptions)],
    )


@pytest.mark.parametrize("split_bytes", [60, 10**6])
def test_oversized_record_from_unbalanced_quote_is_not_assembled(
    spark, tmp_path, split_bytes
):
    (tmp_path / "a").write_text('first\nstray"\n' + "filler\n" * 200 + 'stray"\nlast')
    with using_split_sizes(spark, split_bytes, lines_per_batch=5):
        records_df = read_records(
            spark, resolve_files(spark, [str(tmp_path / "a")]), max_record_bytes=100
        )
    assert [row.line_text for row in sorted(records_df.collect())] == [
        "first",
        '"',
        "last",
    ]


def test_cli_loads_folder_with_quoted_line_breaks(spark, warehouse, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(
            f"{HEADER}\n{csv_line(make_raw_line(hcpcs_desc='a,\nb'))}".encode()
        )
    )
    command = [
        "load",
        "--folder",
        str(tmp_path),
        "--year",
        "2023",
        "--warehouse",
        warehouse.root,
    ]
    assert main(command) == 1 and main([*command, "--quoted-line-breaks"]) == 0
    assert warehouse.raw.read().select("hcpcs_desc").collect() == [("a,\nb",)]
