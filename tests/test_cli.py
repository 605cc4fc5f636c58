"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import (
    make_delivered_line,
    format_export_lines,
    line,
    rows,
    write_feeds,
)
from waybill.catalog import discover_queries
from waybill.cli import COMMANDS, main
from waybill.sources.store import TableStore


@pytest.mark.parametrize("command", COMMANDS)
def test_help_prints_command_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: waybill {command}" in capsys.readouterr().out


def test_queries_command_lists_all_queries(capsys):
    main(["queries"])
    assert [
        text.split(maxsplit=1)[0] for text in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())


def test_extract_applies_options_and_prints_table_paths(spark, tmp_path, capsys):
    (tmp_path / "orders.csv").write_text(
        "\n".join(format_export_lines([line(1, order_date="31.01.2018")]))
    )
    options = ["--format", "csv", "--timestamp-format", "dd.MM.yyyy"]
    main(["extract", str(tmp_path / "orders.csv"), str(tmp_path / "out"), *options])
    table_paths = dict(
        text.split("\t") for text in capsys.readouterr().out.splitlines()
    )
    assert "2018-01-31 00:00:00" in "".join(
        file.read_text() for file in Path(table_paths["staging"]).glob("*.csv")
    )


def test_delete_prints_summary_of_remaining_rows(spark, tmp_path, capsys):
    sales = [(1, 1, 5.0, 1, 1, 1), (2, 2, 7.0, 1, 1, 1)]
    data_dir = write_feeds(
        tmp_path / "data",
        date_file=[(1, "2015-01-01"), (2, "2018-01-01")],
        sales_file=sales,
    )
    main(["load", data_dir, str(tmp_path / "warehouse"), "--strict"])
    main(["delete", str(tmp_path / "warehouse"), "dim_date", "year < 2016"])
    assert "|fact_sales|2|1|7.0|" in capsys.readouterr().out.replace(" ", "")


def test_merge_upserts_deliveries_and_query_saves_result(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path / "data",
        order_lines=[line(1)],
        order_line_updates=[make_delivered_line(1, 1, sales_amount="7")],
    )
    deliveries_path = f"{data_dir}/order_line_updates.parquet"
    export_path = f"{data_dir}/order_lines.parquet"
    main(
        ["merge", deliveries_path, str(tmp_path / "items"), "--start-from", export_path]
    )
    assert rows(TableStore(spark, str(tmp_path / "items")).read("monthly_sales")) == [
        ("2018-01", 1, 7)
    ]

    main(["query", "monthly_sales", data_dir, "--save", str(tmp_path / "result")])
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [("2018-01", 1, 100)]
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "yearly_sales", data_dir])


def test_check_saves_report_row_for_every_file(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for index in range(60):
        (tmp_path / "raw" / f"{index}.csv").write_text("x" * index)
    main(["check", str(tmp_path / "raw"), "--save", str(tmp_path / "report")])
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert rows(report_df, "reason") == [("missing_columns",)] * 59 + [("no_header",)]
