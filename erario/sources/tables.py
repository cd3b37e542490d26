"""Read input tables and enforce their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from erario.schemas import TABLE_SCHEMAS
from erario.sources.stored import StoredTable

CATALOG_PREFIX = "catalog:"
STORED_PREFIX = "stored:"


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's extract. If `data_dir` is `stored:<folder>`, prefer the stored table there when it exists."""
    if data_dir.startswith(STORED_PREFIX):
        table = StoredTable(spark, f"{data_dir.removeprefix(STORED_PREFIX)}/{name}")
        if table.exists():
            return conform_to_schema(table.read(), name)
    return read_extract(spark, data_dir, name)


def scan_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables with `scan_table`."""
    return [scan_table(spark, data_dir, name) for name in names]


def extract_path(data_dir: str, name: str) -> str | None:
    """Return the path of an extract's Parquet file or folder, or None if `data_dir` is a catalog database."""
    return (
        None
        if data_dir.startswith(CATALOG_PREFIX)
        else f"{data_dir.removeprefix(STORED_PREFIX)}/{name}.parquet"
    )


def read_extract(
    spark: SparkSession, data_dir: str, name: str, undeclared: bool = False
) -> DataFrame:
    """Read a source extract from `<data_dir>/<name>.parquet`, or from a table or view in `catalog:<database>`."""
    path = extract_path(data_dir, name)
    df = (
        spark.read.parquet(path)
        if path
        else spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
    )
    return conform_to_schema(df, name, undeclared)


def conform_to_schema(df: DataFrame, name: str, undeclared: bool = False) -> DataFrame:
    """Validate `df` against the schema of table `name`, then reorder and cast its columns to match.

    Extra columns are dropped unless `undeclared` is true. Passing the schema to the Parquet reader instead
    would silently fill missing columns with nulls.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in TABLE_SCHEMAS[name]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"Table {name}: {'; '.join(errors)}")
    extra_fields = [
        field
        for field in df.schema
        if undeclared and field.name.lower() not in TABLE_SCHEMAS[name].names
    ]
    return df.to(StructType([*TABLE_SCHEMAS[name], *extra_fields]))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Check type compatibility. Numeric widths may differ if no rounding is needed; overflow fails at read time."""
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return actual.scale <= expected.scale
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType) or (
            isinstance(actual, DecimalType) and actual.scale == 0
        )
    return actual == expected
