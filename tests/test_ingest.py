import random

import pytest

from tastegrid.functions.numbers import (
    parse_decimal,
    parse_decimal_list,
    parse_integer,
    strip_padding,
)
from tastegrid.plans import ingest, ingest_sql
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.sources.store import Store
from tastegrid.sources.text import read_lines
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows


@pytest.mark.unbroadcast
def test_play_lines_ingest_parses_valid_and_quarantines_invalid(spark, data, output):
    typed_sql = ingest_sql.TYPED_PLAY_LINES
    assert_matches_sql(
        ingest.play_lines_ingest(spark, data.folder, output), data, typed_sql
    )
    assert_written(
        Store(spark, output), data, typed_sql, "play_lines", "'malformed', 'unknown_id'"
    )


def test_point_lines_ingest_parses_valid_and_quarantines_invalid(spark, data, output):
    typed_sql = ingest_sql.TYPED_POINT_LINES
    assert_matches_sql(
        ingest.point_lines_ingest(spark, data.folder, output), data, typed_sql
    )
    assert_written(
        Store(spark, output),
        data,
        typed_sql,
        "point_lines",
        "'wrong_width', 'not_numeric'",
    )


def assert_written(store, data, typed_sql, table, reasons):
    accepted_sql = f"SELECT * EXCLUDE (status) FROM ({typed_sql}) WHERE status = 'ok'"
    quarantine_sql = f"""
        SELECT line_id, file_name, status AS reason, line
        FROM ({typed_sql}) JOIN {table} USING (line_id, file_name) WHERE status IN ({reasons})
    """
    assert_matches_sql(store.read("accepted"), data, accepted_sql)
    assert_matches_sql(store.read("quarantine"), data, quarantine_sql)


def test_audit_accounts_for_every_row(spark, data):
    audit = ingest.play_counts_audit(spark, data.folder)
    assert_matches_sql(audit, data, ingest_sql.PLAY_COUNT_OUTCOMES)


def test_play_lines_ingest_reads_text_files(spark, quirky, tmp_path):
    # The invalid lines are synthetic test data.
    (tmp_path / "b.tsv").write_bytes(b"3\t2\tNaN\n1000\t2\t1\n3\t2\r1\n+03\t4\t1e1")
    (tmp_path / "a.tsv").write_bytes(b"3\t2\t5\r\n\n")
    assert_rows(
        ingest.play_lines_ingest(spark, quirky.folder, text=str(tmp_path)),
        [
            (1, "a.tsv", "ok", 3, 2, 5.0),
            (2, "a.tsv", "blank", None, None, None),
            (3, "b.tsv", "not_positive", None, None, None),
            (4, "b.tsv", "unknown_id", None, None, None),
            (5, "b.tsv", "malformed", None, None, None),
            (6, "b.tsv", "ok", 3, 4, 10.0),
        ],
    )


def test_point_lines_ingest_reads_text_files_with_custom_width(spark, quirky, tmp_path):
    (tmp_path / "p.csv").write_text("1,,2\n,1,3\n\n1,1\n,,\n1,x,1\n")
    assert_rows(
        ingest.point_lines_ingest(spark, quirky.folder, text=str(tmp_path), width=2),
        [
            (1, "p.csv", "ok", 2.0, [1.0, 0.0]),
            (2, "p.csv", "ok", 3.0, [0.0, 1.0]),
            (3, "p.csv", "blank", None, None),
            (4, "p.csv", "wrong_width", None, None),
            (5, "p.csv", "ok", 0.0, [0.0, 0.0]),
            (6, "p.csv", "not_numeric", None, None),
        ],
    )


def test_field_parsing_matches_python_for_plain_ascii_numbers(spark):
    # Generate synthetic fields from random fragments of numeric strings.
    tokens = [
        *"0011579.+-eE \r",
        "e30",
        "9" * 18,
        "d",
        "f",
        "x",
        "_",
        "\x0b",
        "\u00a0",
        "inf",
        "１",
    ]
    rng = random.Random(0)
    fields = {"".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(30_000)}

    def try_parse(number_type, text):
        try:
            return number_type(text) if set(text) <= set("0123456789.+-eE") else None
        except ValueError:
            return None

    def build_expected_row(field):
        text = field.strip(" \r")
        integer = try_parse(int, text)
        decimal = try_parse(float, text)
        fits_int64 = integer is not None and -(2**63) <= integer < 2**63
        return field, integer if fits_int64 else None, decimal, decimal if text else 0.0

    df = create_small_dataframe(spark, zip(fields), "field string")
    text = strip_padding(df.field)
    parsed = (parse_integer(text), parse_decimal(text), parse_decimal_list(df.field)[0])
    assert set(collect_rows(df.select("field", *parsed))) == set(
        map(build_expected_row, fields)
    )


def test_line_ids_preserve_order_across_file_splits(spark, configured, tmp_path):
    files = {
        "a 1+2%.txt": range(1, 40),
        "b.txt": range(40, 3_000),
        "c.txt": range(3_000, 3_500),
    }
    for name, numbers in files.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "10",
    }
    with configured(split_conf):
        lines = sorted(collect_rows(read_lines(spark, str(tmp_path))))
    assert lines == [
        (n, name, str(n)) for name, numbers in files.items() for n in numbers
    ]
