"""Human-readable listings of the person register and the due date calendar."""

from pyspark.sql import DataFrame, SparkSession

from erario import codes
from erario.functions.text import display_name
from erario.operators.lookups import add_code_description
from erario.plans.taxpayers.register import resolve_person
from erario.sources.tables import scan_table, scan_tables


def person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person with the display name that the header load writes to their headers."""
    return scan_table(spark, data_dir, "persons").select(
        "sujeto_id", "cuit", display_name().alias("display_name")
    )


def calendar_with_taxpayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each calendar entry with the person's tax id and name."""
    return resolve_person(*scan_tables(spark, data_dir, "due_calendar", "persons"))


def calendar_with_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each calendar entry with its tax and concept descriptions."""
    entries, dictionary = scan_tables(
        spark, data_dir, "due_calendar", "code_dictionary"
    )
    entries = add_code_description(
        entries, dictionary, codes.TAX_CATALOG, "impuesto", "imp_descr"
    )
    return add_code_description(
        entries,
        dictionary,
        codes.CONCEPT_CATALOG,
        "concepto_obligacion",
        "concepto_descr",
    )
