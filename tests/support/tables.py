"""Helpers to read and write input tables as lists of dicts and compare results with expected rows."""

import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from grantline.sources.tables import TABLE_SCHEMAS


class Tables:
    """A directory of Parquet input tables; ``tables["polls"]`` returns that table's rows."""

    def __init__(self, folder: Path):
        self.folder = Path(folder)
        self.dir = str(folder)

    @classmethod
    def write(cls, folder: Path, **rows_by_table: list[dict]) -> "Tables":
        """Write all input tables. Omitted tables are empty and omitted columns are null."""
        tables = cls(folder)
        for name in TABLE_SCHEMAS:
            tables.add(name, rows_by_table.get(name, []))
        return tables

    def add(self, name: str, rows: list[dict]) -> None:
        """Append rows to a table as a new Parquet file."""
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")

    def _arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def __getitem__(self, name: str) -> list[dict]:
        return self._arrow(name).to_pylist()

    def query(self, sql: str) -> list[dict]:
        """Run a SQL query against the tables in DuckDB."""
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.register(name, self._arrow(name))
            cursor = connection.execute(sql)
            columns = [column[0] for column in cursor.description]
            return [dict(zip(columns, row)) for row in cursor.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    result: DataFrame | list[dict], expected: list[dict], tolerance: float = 0.0
) -> None:
    """Assert that the rows are equal as multisets. Doubles must match exactly unless a tolerance is given."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        column
        for row in (*actual, *expected)
        for column, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> list[str]:
        exact_values = [
            repr(row[column]) for column in sorted(row.keys() - float_columns)
        ]
        return exact_values + [
            "" if row.get(column) is None else f"{row[column] + 0.0:.6e}"
            for column in sorted(float_columns)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"(found, expected) = {str(mismatches)[:600]} in {str(actual_row)[:600]}"
