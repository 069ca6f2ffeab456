"""Read results from Spark, output directories and SQL definitions as plain Python values."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lakerecon.definitions import build_definition_sql
from lakerecon.sources.inputs import SCHEMAS


def to_tuples(table: pa.Table, *columns: str) -> list[tuple]:
    projected = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in projected.columns), strict=True))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        to_tuples(table, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def get_run_dir(output_dir: Path, run_index: int = -1) -> Path:
    return sorted((output_dir / "runs").iterdir())[run_index]


def manifest_files(run_dir: Path) -> dict[str, str]:
    """Return the contents of a run's manifest files, keyed by schema name."""
    return {
        schema_dir.name.partition("=")[2]: "".join(
            map(Path.read_text, sorted(schema_dir.glob("part-*")))
        )
        for schema_dir in run_dir.glob("manifest_files/schema_name=*")
    }


def read_output_table(output_dir: Path, name: str, run_index: int = -1) -> pa.Table:
    """Read a run's output table in file order, defaulting to the latest run."""
    table_dir = get_run_dir(output_dir, run_index) / name
    table = pa.concat_tables(
        pq.read_table(file) for file in sorted(table_dir.glob("*.parquet"))
    )
    # Spark writes UTC timestamps without time zone metadata.
    type_mapping = {pa.timestamp("ns"): pa.timestamp("us", "UTC")}
    return table.cast(
        pa.schema([f.with_type(type_mapping.get(f.type, f.type)) for f in table.schema])
    )


def run_sql(input_dir: Path | str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def assert_matches_definition(
    name: str, result: pa.Table, input_dir: Path | str
) -> None:
    """Assert the result is non-empty and matches its SQL definition's columns, types and rows."""
    expected = run_sql(input_dir, build_definition_sql(name))
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    actual_rows = Counter(to_tuples(result))
    expected_rows = Counter(to_tuples(expected))
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )
    assert actual_rows, "the input gives this job nothing to do"
