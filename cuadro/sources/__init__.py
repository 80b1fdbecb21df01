"""Readers and writers: Parquet tables, text and CSV files, and raw CSV lines."""

from cuadro.sources.csv_lines import (
    drop_header_lines,
    header_of_first_file,
    infer_csv_types,
    line_kind,
    parse_lines,
    parsed_columns,
    strip_cr,
)
from cuadro.sources.files import read_csv, read_lines
from cuadro.sources.tables import read_table, roundtrip_parquet, write_parquet

__all__ = [
    "drop_header_lines",
    "header_of_first_file",
    "infer_csv_types",
    "line_kind",
    "parse_lines",
    "parsed_columns",
    "read_csv",
    "read_lines",
    "read_table",
    "roundtrip_parquet",
    "strip_cr",
    "write_parquet",
]
