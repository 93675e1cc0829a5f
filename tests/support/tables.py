"""Helpers for reading and writing input tables without running Spark jobs."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.schema import TABLE_SCHEMAS


def write_tables(folder, **tables) -> str:
    """Append a Parquet file to each table. Rows are dicts; missing columns are written as null."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def read_table_rows(folder, table_name) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_duckdb_query(folder, query) -> tuple[list[str], list[dict]]:
    """Run a DuckDB query against the tables in `folder` and return the column names and rows."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    result = connection.sql(query)
    columns = list(result.columns)
    return columns, [dict(zip(columns, row)) for row in result.fetchall()]


def read_files_recursively(folder) -> dict[str, bytes]:
    """Return the contents of every file under `folder`, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
