"""Text and CSV readers on small files with odd content, made up for the tests."""

from __future__ import annotations

import pytest

from cuadro.sources.csv_lines import parse_lines
from cuadro.sources.files import read_csv, read_lines

HEADER = "id,país,pib"


def test_lines_keep_carriage_returns_and_parse_to_typed_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{HEADER}\r\n1,España,2.5\r\n2,,3\n".encode())
    (tmp_path / "b.csv").write_bytes(f"{HEADER}\n3,Perú,-1e2".encode())
    lines = read_lines(spark, str(tmp_path))
    assert sorted(map(tuple, lines.collect())) == [
        ("a.csv", "1,España,2.5\r"), ("a.csv", "2,,3"), ("a.csv", f"{HEADER}\r"), ("b.csv", "3,Perú,-1e2"), ("b.csv", HEADER)]
    table = parse_lines(lines, ["id", "country", "gdp"], ["int", "text", "decimal"], header=HEADER)
    assert table.dtypes == [("id", "bigint"), ("country", "string"), ("gdp", "double")]
    assert sorted(map(tuple, table.collect())) == [(1, "España", 2.5), (2, "", 3.0), (3, "Perú", -100.0)]


def test_csv_types_are_inferred_and_empty_fields_are_null(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_bytes(f'{HEADER}\r\n1,"Corea, del Sur",2.5\n2,,\r\n3,Perú,4\n'.encode())
    table = read_csv(spark, str(path))
    assert table.dtypes == [("id", "int"), ("país", "string"), ("pib", "double")]
    assert sorted(map(tuple, table.collect())) == [(1, "Corea, del Sur", 2.5), (2, None, None), (3, "Perú", 4.0)]


def test_csv_with_a_schema_rejects_fields_that_do_not_parse(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("id,name\n1,a\nx,b\n", encoding="utf-8")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(path), "id bigint, name string").collect()


def test_rejected_lines_are_kept_whole(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("id,name\n1,a\nx,b\n2\n3,c,d\nid,name\n4,\n", encoding="utf-8")
    table = read_csv(spark, str(path), "id bigint, name string", rejected="bad")
    good = sorted(tuple(r)[:2] for r in table.collect() if r["bad"] is None)
    assert good == [(1, "a"), (4, None)]
    assert sorted(r["bad"] for r in table.collect() if r["bad"]) == ["2", "3,c,d", "id,name", "x,b"]
    with pytest.raises(ValueError):
        read_csv(spark, str(path), rejected="bad")
