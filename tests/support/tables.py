"""Helpers for building small test tables from partial rows. Omitted columns are null."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from erario.schemas import TABLE_SCHEMAS

PARSERS = {
    DecimalType: Decimal,
    TimestampNTZType: datetime.fromisoformat,
    DateType: date.fromisoformat,
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file. Decimals may be numbers or strings; dates and timestamps may be ISO strings."""
    schema = TABLE_SCHEMAS[table_name]

    def cast_value(column, value):
        parser = PARSERS.get(type(schema[column].dataType))
        return parser(str(value)) if parser and value is not None else value

    path.parent.mkdir(parents=True, exist_ok=True)
    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write an extract with the given rows and return its path. Unspecified tables are written empty."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from an extract as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def frame(spark, schema_ddl: str, rows: list[tuple]):
    """Create a small DataFrame, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
