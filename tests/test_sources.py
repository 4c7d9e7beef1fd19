"""Tests for file and table I/O: round trips, overwrites and malformed input. All data is synthetic."""

import csv
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.support import HEADER, assert_same_rows, line, create_raw_df, collect_tuples
from tillroll import batch, workspace
from tillroll.sources import catalog, export_files

EDGE_CASE_TEXTS = [
    " padded ",
    "007",
    "a,b",
    '"',
    '""',
    'say "hi"',
    '"quoted"',
    'a",b',
    "back\\",
    '\\"',
    "\\n",
    "two\nlines",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    "end\r",
    "#comment",
    "\t",
    " ",
    "\u00a0",
    "\ufeffmark",
    "nul\x00l",
    "\x00",
    "NA",
    "null",
    "e\u0301",
    "\U0001f381",
    "\u2028",
    "long " * 20_000,
    None,
]


def test_exports_map_columns_by_header_and_quarantine_invalid_input(spark, tmp_path):
    reversed_header = ",".join(HEADER.split(",")[::-1])
    (tmp_path / "a b+.csv").write_bytes(
        f'\ufeff{HEADER}\r\n007,"A,""1""",NA\r\n\r\n1,"open\r\n'.encode()
    )
    (tmp_path / "b.csv").write_bytes(
        f"{reversed_header}\nFrance,,,,,S\\M\r ,,8".encode()
    )
    (tmp_path / "c.csv").write_bytes(
        f"{HEADER.replace('Country', 'country')}\n1,A1\n".encode()
    )
    exports = export_files.read_transactions(spark, str(tmp_path))
    assert sorted(
        collect_tuples(
            exports.transactions,
            "file_name",
            "invoice_no",
            "stock_code",
            "description",
            "country",
        )
    ) == [
        ("a b+.csv", "007", 'A,"1"', None, None),
        ("b.csv", "8", None, "S\\M\r ", "France"),
    ]
    assert collect_tuples(exports.malformed_records) == [("a b+.csv", 4, '1,"open')]
    assert collect_tuples(exports.rejected_files) == [("c.csv", ["Country"], 1)]


def test_large_export_preserves_line_numbers_across_input_splits(spark, tmp_path):
    records = [
        f'{line_no},"cut' if line_no % 500 == 0 else f"{line_no},A1"
        for line_no in range(2, 3000)
    ]
    (tmp_path / "long.csv").write_text("\n".join([HEADER, *records]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert (
            export_files.scan_text(spark.read, str(tmp_path))
            .select("split")
            .distinct()
            .count()
            > 10
        )
        exports = export_files.read_transactions(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(collect_tuples(exports.malformed_records, "line_no")) == [
        (500,),
        (1000,),
        (1500,),
        (2000,),
        (2500,),
    ]
    assert exports.transactions.count() == len(records) - 5


@pytest.mark.parametrize(
    "name",
    [
        "é/x y.csv",
        "выгрузка продаж за сентябрь, склад номер один, итог.csv",
        "長" * 999,
    ],
)
def test_restored_export_has_header_in_every_part_file(spark, tmp_path_factory, name):
    lines = [HEADER, *(f"{i},A1" for i in range(25))]
    output_dir = tmp_path_factory.mktemp("restored")
    archive = pa.table(
        {"file_name": [name] * 26, "line_no": range(5, 31), "line_text": lines}
    )
    restored = export_files.restore_exports(
        spark.createDataFrame(archive), str(output_dir), lines_per_part=10
    )
    assert [
        part.read_text().split("\n")[0] for part in output_dir.rglob("part-*.txt")
    ] == [HEADER] * 3
    transactions_df = export_files.read_transactions(
        spark, restored.files, restored.with_names
    ).transactions
    assert_same_rows(
        collect_tuples(transactions_df, "file_name", "invoice_no"),
        [(name, str(i)) for i in range(25)],
    )


def test_reads_exports_with_multiline_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f'{HEADER}\n01,A1,"two\nlines",1,x,NA,,France\n')
    transactions_df = export_files.read_multiline_transactions(spark, str(tmp_path))
    assert collect_tuples(transactions_df) == [
        ("01", "A1", "two\nlines", "1", "x", None, None, "France")
    ]


def test_publish_overwrites_existing_tables_and_orphaned_files(spark, tmp_path):
    catalog.create_database(spark, "published", str(tmp_path / "o'clock sales"))
    spark.range(9).write.parquet(str(tmp_path / "o'clock sales" / "orphan"))
    catalog.publish_tables({"known": spark.range(5).toDF("old")}, "published")
    counts_df = catalog.publish_tables(
        {"known": spark.range(2), "orphan": spark.range(3)}, "published"
    )
    assert sorted(collect_tuples(counts_df)) == [("known", 2), ("orphan", 3)]
    assert spark.table("published.known").columns == ["id"]
    assert spark.read.parquet(str(tmp_path / "o'clock sales" / "orphan")).count() == 3


def test_load_reports_all_missing_files_and_writes_nothing(spark, tmp_path):
    (tmp_path / "here.csv").write_text("a\n1\n")
    paths = {name: str(tmp_path / f"{name}.csv") for name in ("here", "gone", "lost")}
    with pytest.raises(FileNotFoundError, match=r"gone\.csv.*lost\.csv"):
        catalog.load_csv_tables(spark, paths, "never_made")
    assert not spark.catalog.databaseExists("never_made")


def test_batch_job_cleans_up_scratch_tables(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    scratch_dir = tmp_path / "scratch"
    original_shared_root = workspace.shared_root
    monkeypatch.setattr(
        workspace,
        "shared_root",
        lambda s: str(scratch_dir) if s is session else original_shared_root(s),
    )
    database = catalog.open_stored_database(session, str(tmp_path / "tables"))
    assert batch.publish_marts(create_raw_df(session, [line()]), database).count() == 9
    assert [path.is_dir() for path in scratch_dir.rglob("*")] == [True]


def test_published_tables_are_readable_from_new_session(spark, tmp_path):
    for row_count in (5, 2):
        catalog.publish_tables(
            {"numbers": spark.range(row_count)},
            catalog.open_stored_database(spark, str(tmp_path)),
        )
        new_session = spark.newSession()
        assert (
            new_session.table(
                f"{catalog.open_stored_database(new_session, str(tmp_path))}.numbers"
            ).count()
            == row_count
        )
    with pytest.raises(FileNotFoundError, match="absent"):
        catalog.read_published_table(
            spark, catalog.open_stored_database(spark, str(tmp_path)), "absent"
        )


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    materialised_df = workspace.materialise(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))
