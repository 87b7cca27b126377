"""Test CSV round trips and type inference."""

import math
from datetime import date, datetime
from itertools import product

import pytest

from prepkit.sources.csv import export_csv, infer_csv_columns, read_csv, write_csv
from tests.datasets import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def round_trip(spark, table, tmp_path_factory):
    def write_and_read(rows, schema):
        output_dir = str(tmp_path_factory.mktemp("csv") / "export")
        write_csv(table(rows, schema), output_dir)
        return read_csv(spark, output_dir, schema)

    return write_and_read


def test_round_trip_preserves_edge_case_text_in_first_and_last_columns(round_trip):
    rows = [
        (text, row_id, text)
        for row_id, text in enumerate([*EDGE_CASE_TEXTS, "a", None])
    ]
    actual = round_trip(rows, "a string, id int, b string").orderBy("id").collect()
    assert actual == [(text or None, row_id, text or None) for text, row_id, _ in rows]


def test_round_trip_preserves_special_character_combinations(round_trip):
    special_chars = '",\\\r\n\t\0 #a\u2028'
    texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product(special_chars, repeat=n)
    ]
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    assert (
        round_trip(rows, "a string, id int, b string").orderBy("id").collect() == rows
    )


def test_round_trip_preserves_numeric_and_timestamp_precision(round_trip):
    rows = [
        (
            1,
            60371001001000.0,
            2**63 - 1,
            date(2017, 1, 2),
            datetime(2017, 3, 12, 2, 30, 0, 123456),
        ),
        (2, 0.1 + 0.2, -1, None, None),
        (3, 5e-324, None, None, None),
    ]
    schema = "id int, x double, n bigint, day date, moment timestamp_ntz"
    actual = round_trip([*rows, (None, math.nan, None, None, None)], schema)
    assert collect_sorted_rows(actual) == [(None,) * 5, *rows]


def test_round_trip_preserves_rows_identical_to_header(round_trip):
    assert (
        collect_sorted_rows(round_trip([("a", "b")] * 3, "a string, b string"))
        == [("a", "b")] * 3
    )


def test_export_replaces_previous_output_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path)
    write_csv(spark.range(9), f"{output_dir}/current")
    for num_rows in (5, 2):
        assert export_csv(spark.range(num_rows), output_dir) == f"{output_dir}/current"
        assert (
            spark.read.csv(output_dir, header=True, recursiveFileLookup=True).count()
            == num_rows
        )
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(Exception, match="broken"):
        export_csv(
            spark.range(7).selectExpr("if(id < 6, id, raise_error('broken')) AS id"),
            output_dir,
        )
    assert collect_sorted_rows(read_csv(spark, output_dir, "id bigint")) == [(0,), (1,)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_round_trip_preserves_nulls_and_blanks_in_single_column(round_trip):
    assert collect_sorted_rows(round_trip([("a",), (None,), (" ",)], "s string")) == [
        (None,),
        (" ",),
        ("a",),
    ]


def test_read_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("id\n1\nx\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), "id bigint").collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_types_are_inferred_from_every_record(spark, tmp_path, line_end):
    lines = [
        "whole,real.x,code,blank,void,huge,late",
        "-1,1.,0710, ,,123456789012345678901,1",
        '+2,.5e-3,7E10,,"",1,"2\n"',
        ",3,,,,,3",
    ]
    (tmp_path / "extract.csv").write_bytes(line_end.join(lines).encode())
    actual = infer_csv_columns(spark, str(tmp_path)).orderBy("position").collect()
    assert [
        (row.column_name, row.inferred_type, row.non_null, row.num_rows)
        for row in actual
    ] == [
        ("whole", "integer", 2, 3),
        ("real.x", "float", 3, 3),
        ("code", "float", 2, 3),
        ("blank", "text", 1, 3),
        ("void", "empty", 0, 3),
        ("huge", "integer", 2, 3),
        ("late", "text", 3, 3),
    ]
    typed_df = read_csv(spark, str(tmp_path))
    assert typed_df.first() == (-1, 1.0, 710.0, " ", None, "123456789012345678901", "1")
