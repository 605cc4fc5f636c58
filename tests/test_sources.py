"""Tests for raw file ingestion, CSV parsing and checkpoint storage."""

from __future__ import annotations

import gzip
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_feeds import NAMES
from tests.support import (
    assert_same_table,
    format_export_lines,
    make_feed_df,
    make_df,
    line,
    rows,
)
from waybill.sources import quoted_lines
from waybill.sources.exports import ParsedExport, number_records
from waybill.sources.formats import read_csv, read_files, write_files
from waybill.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize_to_parquet,
    get_checkpoint_folder,
)
from waybill.sources.text_files import TextFiles


def test_line_numbers_are_preserved_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    files = {
        "a+b 1%.csv": [f"a{n}" * (n % 4) for n in range(1, 1502)],
        "b.csv": ["x", "", "é"],
        "c.csv": ["y", "z"],
    }
    for name, texts in files.items():
        (tmp_path / name).write_bytes("\r\n".join(texts).encode())
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"packed\n"))
    lines_df = TextFiles(session, str(tmp_path)).lines()
    expected = [
        (name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts, start=1)
    ]
    assert lines_df.rdd.getNumPartitions() > 5
    assert rows(lines_df) == [*expected, ("d.csv.gz", 1, "packed")]


def test_split_size_change_between_passes_raises_instead_of_losing_rows(
    spark, tmp_path
):
    session = spark.newSession()
    (tmp_path / "1.csv").write_text(
        "\n".join(format_export_lines(line(n) for n in range(100)))
    )
    export = ParsedExport.from_folder(session, str(tmp_path))
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    with pytest.raises(Exception, match="split differently"):
        export.records().collect()


def test_same_named_files_in_different_folders_stay_distinct(spark, tmp_path):
    for day in ("mon", "tue"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "orders.csv").write_text(day)
    actual = rows(TextFiles(spark, f"{tmp_path}/*").lines(), "file_name", "line_text")
    assert [(name[-14:], text) for name, text in actual] == [
        ("mon/orders.csv", "mon"),
        ("tue/orders.csv", "tue"),
    ]


def test_finds_header_after_splits_containing_only_blank_lines(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    (tmp_path / "1.csv").write_text(
        "\n" * 9000 + "\n".join(format_export_lines(line(n) for n in range(1, 201)))
    )
    records_df = number_records(
        ParsedExport.from_folder(session, str(tmp_path)).records()
    )
    assert rows(records_df, "record_no", "order_item_id") == [
        (n, str(n)) for n in range(1, 201)
    ]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [
        *NAMES,
        " ",
        '"',
        '""',
        "two\nlines",
        "two\r\nlines",
        "\r",
        "\ttab\t",
        "null",
        "\\",
        '\\"',
    ]
    timestamp = datetime(2018, 1, 31, 9, 5, 1, tzinfo=UTC)
    source_df = make_df(
        spark, text=texts, place=range(len(texts)), moment=[timestamp] * len(texts)
    ).selectExpr(
        "*",
        "0.1D + 1e-7 * place AS amount",
        "date(moment) AS day",
        "place > 3 AS flag",
        "map('a b', text) AS extras",
    )
    write_files(source_df, str(tmp_path / "out"), file_format)
    reloaded_df = read_files(
        spark, [str(tmp_path / "out")], file_format, source_df.schema
    )
    assert_same_table(reloaded_df, source_df)
    assert rows(reloaded_df, "amount") == rows(source_df, "amount")


def test_external_csv_is_read_as_strings_unless_types_are_inferred(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'id,amount,day,name\n1,2.5,2018-01-05,"a,""b"" "\n', encoding="utf-8-sig"
    )
    assert rows(read_csv(spark, str(tmp_path / "t.csv")), "id", "name") == [
        ("1", 'a,"b" ')
    ]
    assert rows(read_csv(spark, str(tmp_path / "t.csv"), infer_types=True)) == [
        (1, 2.5, date(2018, 1, 5), 'a,"b" ')
    ]


@pytest.mark.parametrize(
    "second_part", ["id,amount\n2,1,234.50\n", "amount,id\n700,12\n"]
)
def test_external_csv_fails_on_extra_fields_or_header_mismatch(
    spark, tmp_path, second_part
):
    # The second file is intentionally invalid.
    (tmp_path / "1.csv").write_text("id,amount\n1,2.5\n")
    (tmp_path / "2.csv").write_text(second_part)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), infer_types=True).select("id").collect()


def test_multiline_fields_are_preserved_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    texts = [
        "plain",
        "two\nlines",
        'a "quote;\n\n\nand" gaps\r\n',
        "\r",
        "many\n" * 2000,
        "\n",
    ]
    records = format_export_lines(
        line(n, product_description=text, cust_city=text)
        for n, text in enumerate(texts)
    )
    (tmp_path / "1.csv").write_bytes("\r\n".join(records).encode("utf-8-sig"))
    (tmp_path / "2.csv").write_text(
        "\n".join([*records[:2], '"never closed', "at all"])
    )
    export = ParsedExport.from_folder(session, str(tmp_path), multi_line=True)
    actual = rows(
        number_records(export.records()),
        "record_no",
        "cust_city",
        "product_description",
        "order_item_id",
    )
    assert actual == [(n + 1, text, text, str(n)) for n, text in enumerate(texts)]
    assert rows(export.refused_files(), "file_name", "reason") == [
        ("2.csv", "open_quote")
    ]


def test_multiline_parsing_shuffles_only_lines_at_batch_boundaries(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "60000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    records = format_export_lines(
        line(n, product_description='a "b"\r\n\n' * (n % 5)) for n in range(1000)
    )
    # The last file is intentionally malformed.
    files = {
        "1.csv": ["", "", *records, "", ""],
        "2.csv": records[:9],
        "3.csv": [*records[:9], '"open', "end"],
    }
    for name, texts in files.items():
        (tmp_path / name).write_bytes("\r\n".join(texts).encode())
    lines_df = TextFiles(session, str(tmp_path), "\n").lines()
    join = quoted_lines.join_quoted_lines
    shuffle_counts = []

    def counting_join(fragments_df, **options):
        shuffle_counts.append(fragments_df.count())
        return join(fragments_df, **options)

    monkeypatch.setattr(quoted_lines, "join_quoted_lines", counting_join)
    export = ParsedExport.from_folder(session, str(tmp_path), multi_line=True)
    expected = ParsedExport(materialize_to_parquet(join(lines_df)))
    assert 0 < sum(shuffle_counts) < lines_df.count() / 10
    assert_same_table(export.lines_in_sequence(), expected.lines_in_sequence())
    assert rows(export.refused_files()) == [("3.csv", "", "open_quote")]


def test_multiline_files_are_read_once(spark, tmp_path, monkeypatch):
    (tmp_path / "1.csv").write_text(
        "\n".join(
            format_export_lines([line(1, cust_city="two\nlines", segment=None)] * 5)
        )
    )
    (tmp_path / "2.csv").touch()
    df_class, written_dfs = type(spark.range(0)), []
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: written_dfs.append(df) or DataFrameWriter(df)),
    )
    export = ParsedExport.from_folder(spark, str(tmp_path), multi_line=True)
    records_df = materialize_to_parquet(export.records())
    assert rows(records_df, "line_no", "cust_city", "segment") == [
        (n, "two\nlines", None) for n in range(2, 12, 2)
    ]
    assert rows(export.refused_files(), "file_name", "reason") == [
        ("2.csv", "no_header")
    ]
    assert (
        sum(path.endswith("1.csv") for df in written_dfs for path in df.inputFiles())
        == 1
    )


@pytest.mark.parametrize(
    "texts, inside",
    [
        (["middle", 'end";1', '2;"next'], True),
        (['""a"" b', 'c",1'], True),
        (['1;"";"start', 'end";1'], False),
        (['1;"a ""b"""'], False),
        (["1;2", ""], False),
    ],
)
def test_split_quote_state_is_inferred_from_first_quote_after_plain_text(texts, inside):
    assert quoted_lines._guess_starts_inside_quote(pa.array(texts)) == inside


def test_wrong_quote_state_guess_does_not_affect_records(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    # Inputs designed to mislead the heuristic: a long field containing no quotes, stray quotes, and a non-UTF-8 byte.
    body = b"".join(b'%d;"a\r\n\nb\xe9";c\r\n' % n for n in range(400))
    files = {
        "long": b'"' + b"x\n\n" * 3000 + b'"\n',
        "strays": b'5" nail\n' + body + b'6" nail\n',
        "open": b'5"\n',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(b"header\n" + content + body)
    records_df, _ = quoted_lines.QuotedFiles(
        session, str(tmp_path)
    ).records_and_landmarks()
    assert_same_table(
        records_df,
        quoted_lines.join_quoted_lines(TextFiles(session, str(tmp_path), "\n").lines()),
    )


@pytest.mark.parametrize("gap", [7, 2**62])
def test_positions_increase_across_files_regardless_of_line_numbering(
    large_scale_spark, gap
):
    files = {
        name: format_export_lines(line(n, segment=f"{name}{n}") for n in range(3))
        for name in "ba"
    }
    lines = [
        ((n - 2) * gap + ord(name), name, text)
        for name, texts in files.items()
        for n, text in enumerate(texts)
    ]
    actual = rows(
        ParsedExport(
            make_feed_df(large_scale_spark, "export_lines", lines)
        ).lines_in_sequence(),
        "position",
        "segment",
    )
    assert list(dict(actual).values()) == ["a0", "a1", "a2", "b0", "b1", "b2"]


def _make_session_stub(
    master: str, checkpoint_dir: str | None, recorded_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_requires_configured_checkpoint_folder():
    recorded_dirs = []
    assert (
        get_checkpoint_folder(
            _make_session_stub("yarn", "hdfs:///checkpoints", recorded_dirs)
        )
        == "hdfs:///checkpoints"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(_make_session_stub("yarn", None, recorded_dirs))
    assert recorded_dirs == ["hdfs:///checkpoints"]


def test_intermediate_results_are_materialized_in_checkpoint_folder(spark):
    materialized_df = materialize_to_parquet(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
