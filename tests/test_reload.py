"""Tests for the full reload, using CSV files written without Spark."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from fundkeel.assets.deals import with_moic_differences
from fundkeel.assets.queries import asset_moic
from fundkeel.landing import records
from fundkeel.landing.reload import reload_raw
from fundkeel.quality.queries import raw_row_counts
from fundkeel.sources.raw import MissingTablesError, RawTables
from fundkeel.sources.schemas import RAW_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.books import (
    format_csv_line,
    write_raw_tables,
    write_extract,
    write_parquet_file,
)
from tests.comparison import assert_same_rows

NAV_FILE = {"fund_navs": "valuations.csv"}


def test_reload_preserves_all_values_and_is_idempotent(spark, tmp_path):
    tables = {
        table: rows
        for table, rows in generate_edge_case_tables(seed=2).items()
        if table in RAW_SCHEMAS
    }
    for fund, name in zip(
        tables["funds"],
        ["two\nlines", "carriage\r\nreturn", '""', '\\"', "#1", "NULL", "\0"],
    ):
        fund["fund_name"] = name
    for table, rows in tables.items():
        write_extract(
            tmp_path / "csv" / f"{table}.csv",
            table,
            [format_csv_line(table, row) for row in rows],
        )
        for row in rows:
            row.update(
                {
                    name: None
                    for name in row
                    if row[name] == "" and RAW_SCHEMAS[table][name].nullable
                }
            )
    source = RawTables(spark, write_raw_tables(tmp_path / "source", **tables))

    for _ in range(2):
        raw = reload_raw(spark, str(tmp_path / "csv"), str(tmp_path / "raw"))
    for table in tables:
        assert raw[table].dtypes == source[table].dtypes
        assert_same_rows(raw[table], source[table])


# Intentionally malformed CSV lines.
@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            format_csv_line("fund_navs", nav_amount="1.005"),
            r"fund_navs.nav_amount is not a valid decimal\(19,2\): 1.005",
        ),
        (
            format_csv_line("fund_navs", nav_amount='"1,000"'),
            "fund_navs.nav_amount is not a valid",
        ),
        (
            format_csv_line("fund_navs", quarter_sequence="2147483648"),
            "fund_navs.quarter_sequence is not a valid int",
        ),
        (
            format_csv_line("fund_navs", currency=""),
            "fund_navs.currency must not be empty",
        ),
        (
            format_csv_line("fund_navs", fund_id='""'),
            "fund_navs.fund_id must not be empty",
        ),
        (format_csv_line("fund_navs") + ",surplus", "valuations.csv"),
        ("1,1,cut short", "valuations.csv"),
        (
            format_csv_line("fund_navs", currency='say "no"'),
            "valuations.csv has a record that is not 14 soundly quoted",
        ),
        (
            format_csv_line("fund_navs", currency='"open'),
            "valuations.csv has a quote that is never closed",
        ),
    ],
)
def test_invalid_extract_is_rejected_and_table_is_unchanged(
    spark, tmp_path, line, complaint
):
    def load(*lines):
        write_extract(tmp_path / NAV_FILE["fund_navs"], "fund_navs", lines)
        return reload_raw(spark, str(tmp_path), str(tmp_path / "raw"), NAV_FILE)

    raw = load(format_csv_line("fund_navs", {"nav_id": 7}))
    with pytest.raises(Exception, match=complaint):
        load(format_csv_line("fund_navs", {"nav_id": 8}), line)
    assert [row.nav_id for row in raw["fund_navs"].collect()] == [7]


def test_loads_crlf_line_endings(spark, tmp_path):
    lines = [
        format_csv_line("fund_navs", {"quarter_sequence": sequence})
        for sequence in (1, None)
    ]
    write_extract(
        tmp_path / NAV_FILE["fund_navs"], "fund_navs", [*lines, ""], line_end="\r\n"
    )
    raw = reload_raw(spark, str(tmp_path), str(tmp_path / "raw"), NAV_FILE)
    assert [row.quarter_sequence for row in raw["fund_navs"].collect()] == [1, None]


def test_multiline_records_spanning_input_splits_load_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "PAGE_LINES", 7)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    embedded_record = f"\r\n{format_csv_line('fund_navs')}\r\n"
    values = [
        "plain",
        "a\r\nb",
        "a\nb",
        "a\rb",
        "\r\n\r\n",
        '"\r\n"',
        "ends\r",
        embedded_record,
        "Zürich\n",
    ]
    navs = [
        {
            "nav_id": n,
            "fund_code": values[n % 9],
            "valuation_status": values[n // 9 % 9],
        }
        for n in range(400)
    ]
    navs[200]["currency"] = "longer than several splits\r\n" * 600
    path = tmp_path / NAV_FILE["fund_navs"]
    write_extract(
        path,
        "fund_navs",
        [format_csv_line("fund_navs", row) for row in navs],
        line_end="\r\n",
    )
    assert session.read.text(str(path), lineSep="\n").rdd.getNumPartitions() > 10

    raw = reload_raw(session, str(tmp_path), str(tmp_path / "raw"), NAV_FILE)
    assert_same_rows(
        raw["fund_navs"],
        RawTables(spark, write_raw_tables(tmp_path / "source", fund_navs=navs))[
            "fund_navs"
        ],
    )
    assert len(raw["fund_navs"].inputFiles()) > 5
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 10_000)
    with pytest.raises(Exception, match="overlong quoted value"):
        reload_raw(session, str(tmp_path), str(tmp_path / "raw"), NAV_FILE)


def test_only_files_with_multiline_values_are_spooled(spark, tmp_path, monkeypatch):
    original_spooled, row_counts = records.spooled, []
    monkeypatch.setattr(
        records,
        "spooled",
        lambda df: row_counts.append(df.count()) or original_spooled(df),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    navs = [
        {"nav_id": n, "valuation_status": 'a "b", c' if n else "two\nlines"}
        for n in range(300)
    ]
    rows_by_file = {
        "100% new.csv": navs[:3],
        "a.csv": navs[3:4],
        "b.csv": navs[4:6],
        "c.csv": [],
        "d e.csv": navs[6:],
    }
    for name, rows in rows_by_file.items():
        write_extract(
            tmp_path / "navs" / name,
            "fund_navs",
            [format_csv_line("fund_navs", row) for row in rows],
        )

    raw = reload_raw(
        session, str(tmp_path), str(tmp_path / "raw"), {"fund_navs": "navs"}
    )
    assert_same_rows(
        raw["fund_navs"],
        RawTables(spark, write_raw_tables(tmp_path / "source", fund_navs=navs))[
            "fund_navs"
        ],
    )
    assert max(row_counts) == 5


def test_extract_without_free_text_columns_is_scanned_once(spark, tmp_path, cost_of):
    lines = [
        format_csv_line("fund_navs", {"valuation_status": status})
        for status in ('a "b", c', None) * 50
    ]
    write_extract(tmp_path / NAV_FILE["fund_navs"], "fund_navs", [*lines, ""])
    metrics = cost_of(
        lambda: reload_raw(spark, str(tmp_path), str(tmp_path / "raw"), NAV_FILE)
    )
    assert metrics.rows_read == 102
    counts_df = (
        RawTables(spark, str(tmp_path / "raw"))["fund_navs"]
        .groupBy("nav_id", "valuation_status")
        .count()
    )
    assert set(counts_df.collect()) == {(1, 'a "b", c', 50), (1, None, 50)}


def test_multiline_name_does_not_trigger_load_retry(spark, tmp_path):
    write_extract(
        tmp_path / "funds.csv",
        "funds",
        [format_csv_line("funds", {"fund_name": "two\nlines"})],
    )
    raw = reload_raw(
        spark, str(tmp_path), str(tmp_path / "raw"), {"funds": "funds.csv"}
    )
    assert [row.fund_name for row in raw["funds"].collect()] == ["two\nlines"]
    assert not raw.stored("funds").obsolete_folders()


def test_header_quotes_are_parsed_and_validated(spark, tmp_path):
    def load(*lines: str) -> RawTables:
        (tmp_path / NAV_FILE["fund_navs"]).write_text("\n".join(lines))
        return reload_raw(spark, str(tmp_path), str(tmp_path / "raw"), NAV_FILE)

    assert load()["fund_navs"].count() == 0
    assert (
        load('"Nav', format_csv_line("fund_navs"), 'Id"', format_csv_line("fund_navs"))[
            "fund_navs"
        ].count()
        == 1
    )
    # Intentionally malformed header.
    with pytest.raises(
        Exception, match="valuations.csv has a quote that is never closed"
    ):
        load('"NavId', format_csv_line("fund_navs"))


def test_edge_case_literals_load_up_to_type_limits(spark, tmp_path):
    def load(**fields: str):
        path = tmp_path / NAV_FILE["fund_navs"]
        write_extract(path, "fund_navs", [format_csv_line("fund_navs", **fields)])
        # Inject an invalid UTF-8 byte.
        path.write_bytes(path.read_bytes().replace(b"?", b"\xff"))
        return (
            reload_raw(spark, str(tmp_path), str(tmp_path / "raw"), NAV_FILE)[
                "fund_navs"
            ]
            .select(*fields)
            .first()
        )

    cases = {
        "nav_id": (str(2**63 - 1), 2**63 - 1),
        "fund_id": (str(-(2**63)), -(2**63)),
        "valuation_date_serial": (f'"-{"0" * 40}{2**31}"', -(2**31)),
        "nav_amount": (f"-{'9' * 17}.99{'0' * 40}", Decimal(f"-{'9' * 17}.99")),
        "quarter_sequence": ('""', None),
        "currency": ("a\rb?", "a\rb\ufffd"),
    }
    loaded_row = load(**{name: text for name, (text, _) in cases.items()})
    assert list(loaded_row) == [value for _, value in cases.values()]
    for name, overflow_value in {"nav_id": 2**63, "nav_amount": 10**17}.items():
        with pytest.raises(Exception, match=f"{name} is not a valid"):
            load(**{name: str(overflow_value)})


def test_reload_takes_precedence_over_parquet_export_in_same_directory(spark, tmp_path):
    raw_path = write_raw_tables(tmp_path / "raw", fund_navs=[{"nav_id": 1}])
    write_extract(
        tmp_path / NAV_FILE["fund_navs"],
        "fund_navs",
        [format_csv_line("fund_navs", {"nav_id": 2})],
    )
    reload_raw(spark, str(tmp_path), raw_path, NAV_FILE)
    assert [
        row.nav_id for row in RawTables(spark, raw_path)["fund_navs"].collect()
    ] == [2]


def test_asset_snapshots_load_with_and_without_gross_moic(spark, tmp_path):
    raw_path = write_raw_tables(tmp_path / "raw")
    header = ",".join(RAW_SCHEMAS["asset_snapshots"].names)
    narrow, wide = (
        format_csv_line("asset_snapshots", {"asset_id": asset_id, "fair_value": 2})
        for asset_id in (1, 2)
    )

    def load(*wide_lines: str) -> RawTables:
        write_extract(tmp_path / "assets" / "narrow.csv", "asset_snapshots", [narrow])
        (tmp_path / "assets" / "wide.csv").write_text(
            "\n".join([f"{header},gross_moic", *wide_lines])
        )
        return reload_raw(spark, str(tmp_path), raw_path, {"asset_snapshots": "assets"})

    loaded_df = with_moic_differences(
        load(f"{wide},3.25", f"{wide},").stored("asset_snapshots").read()
    )
    assert set(loaded_df.select("asset_id", "gross_moic", "moic_gap").collect()) == {
        (1, None, None),
        (2, 3.25, 0.25),
        (2, None, None),
    }
    assert [row.gross_moic for row in asset_moic(spark, raw_path).collect()] == [3, 3]
    # Intentionally malformed CSV lines.
    errors_by_line = {
        wide: "of 17 and of 18",
        f"{wide},1,2": "of 18 and of 19",
        f"{wide},2x": "gross_moic is not a valid",
    }
    for line, expected_error in errors_by_line.items():
        with pytest.raises(Exception, match=expected_error):
            load(line)


def test_missing_extract_aborts_reload_before_writing(spark, tmp_path):
    write_extract(tmp_path / "funds.csv", "funds", [])
    with pytest.raises(MissingTablesError, match="investors.csv, commitments.csv"):
        reload_raw(spark, str(tmp_path), str(tmp_path / "raw"))
    assert not Path(tmp_path / "raw").exists()


def test_row_counts_error_lists_all_missing_tables(spark, tmp_path):
    for table in set(RAW_SCHEMAS) - {"investors", "fx_rates"}:
        write_parquet_file(tmp_path / f"{table}.parquet", table, [])
    with pytest.raises(MissingTablesError, match="investors, fx_rates$"):
        raw_row_counts(spark, str(tmp_path))


def test_row_counts_are_compared_with_expected_counts(spark, tmp_path):
    raw_path = write_raw_tables(tmp_path, funds=[{}, {}], investors=[{}])
    report = {
        row.table_name: row[1:]
        for row in raw_row_counts(
            spark, raw_path, {"funds": 2, "investors": 3}
        ).collect()
    }
    assert (report["funds"], report["investors"], report["cashflows"]) == (
        (2, 2, True),
        (1, 3, False),
        (0, None, None),
    )


def test_row_counts_print_sample_rows_by_default(spark, tmp_path, capsys):
    raw_row_counts(
        spark, write_raw_tables(tmp_path, funds=[{"fund_name": "Example I"}] * 12)
    )
    stderr = capsys.readouterr().err
    assert (
        stderr.count("Example I") == 10 and "Some rows of investor_cashflows" in stderr
    )
