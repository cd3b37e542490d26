"""Column names, expressions and filters shared by the ledger reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from erario import codes
from erario.functions.money import zero_if_null
from erario.operators.filters import exclude_codes
from erario.sources.tables import scan_table

MOVEMENT_ID = "cta_cte_id"
ACCOUNT = "clave_imponible"
OBLIGATION = "numero_obligacion_impuesto"
POSTED_AT = "fecha_movimiento"
DUE_DATE = "fecha_vencimiento"


def movement_amount() -> Column:
    """Return a movement's net amount. Credits are stored as negative values, so they are added to debits."""
    return zero_if_null("debitos") + zero_if_null("creditos")


def filter_non_technical_movements(
    ledger: DataFrame, excluded_kinds: Sequence[int] = codes.TECHNICAL_KINDS
) -> DataFrame:
    """Filter out technical entries and movements with a null `concepto_cta_cte`."""
    return exclude_codes(ledger, "concepto_cta_cte", excluded_kinds)


def scan_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-technical ledger movements from `data_dir` and add their net `amount`."""
    return filter_non_technical_movements(
        scan_table(spark, data_dir, "ledger")
    ).withColumn("amount", movement_amount())
