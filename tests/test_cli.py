"""End-to-end CLI tests, from CSV exports to reports."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import HEADER, line, collect_tuples, write_tables
from tillroll.cli import main


def test_exports_are_analysed_loaded_and_reported(spark, tmp_path, capsys):
    raw_path = tmp_path / "raw.csv"
    output_dir = tmp_path / "outputs"
    raw_path.write_text(f"{HEADER}\n1,A1,MUG,3,05/06/2024 09:07,2.50,10,France\n")
    (output_dir / "sales_clean").mkdir(parents=True)
    (output_dir / "sales_clean" / "part-of-a-stopped-run.csv").write_text(
        "invoice_no\n1\n"
    )
    main(["analyse", str(raw_path), "--output", str(output_dir)])
    assert len(list(output_dir.glob("*/_SUCCESS"))) == 11
    main(
        ["load", str(raw_path), str(output_dir), "--database", "from_the_command_line"]
    )
    capsys.readouterr()
    main(["report", "headline_kpis", "--database", "from_the_command_line"])
    assert "|7.5|1|1|7.5|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.background
def test_report_reads_published_tables_from_separate_process(spark, tmp_path):
    input_dir = write_tables(tmp_path, [line(invoice_date="05.06.2024")])
    folder_args = ["--folder", str(tmp_path / "tables")]
    main(
        [
            "publish",
            f"{input_dir}/sales_raw.parquet",
            *folder_args,
            "--date-format",
            "yyyy-MM-dd",
            "dd.MM.yyyy",
        ]
    )
    command = [
        sys.executable,
        "-m",
        "tillroll",
        "report",
        "monthly_trend",
        *folder_args,
    ]
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert "|1|Jun2024|2024|6|2.5|1|1.0|" in result.stdout.replace(
        " ", ""
    ), result.stderr


def test_query_writes_to_output_directory(spark, tmp_path):
    main(
        [
            "query",
            "monthly_revenue",
            write_tables(tmp_path / "in", [line()]),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out" / "monthly_revenue"))
    ) == [(2024, 6, "Jun 2024", 2.5, 1, 1)]


def test_watch_bootstraps_from_historical_data(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path / "in", [line()], [line(), line(invoice_no=2)])
    spark.read.parquet(f"{input_dir}/invoice_feed.parquet").write.parquet(
        str(tmp_path / "landing")
    )
    options = [
        "--output",
        str(tmp_path / "out"),
        "--history",
        f"{input_dir}/sales_raw.parquet",
    ]
    main(["watch", "monthly_revenue", str(tmp_path / "landing"), *options])
    assert "|Jun2024|5.0|2|" in capsys.readouterr().out.replace(" ", "")


def test_load_exits_with_error_listing_missing_files(spark, tmp_path):
    with pytest.raises(SystemExit, match="raw.csv.*cleaning_log"):
        main(["load", str(tmp_path / "raw.csv"), str(tmp_path), "--database", "unused"])


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Recency, frequency and spend" in capsys.readouterr().out
