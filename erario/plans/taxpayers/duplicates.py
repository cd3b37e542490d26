"""Near-duplicate detection for the person register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.text import normalize_name, display_name
from erario.operators.similarity import find_near_duplicates
from erario.sources.tables import scan_table


def similar_taxpayer_names(
    spark: SparkSession, data_dir: str, *, min_length: int = 10
) -> DataFrame:
    """Return each person whose name is within edit distance 2 of another person's, along with one such match.

    Duplicate records make the header load's name and due date lookups fail. Matching ignores case and repeated
    spaces but is accent-sensitive. Names under `min_length` characters are skipped as too short to match reliably.
    """
    names = scan_table(spark, data_dir, "persons").select(
        F.col("sujeto_id").alias("id"), normalize_name(display_name()).alias("text")
    )
    return find_near_duplicates(
        names.filter(F.length("text") >= min_length)
    ).withColumnRenamed("id", "sujeto_id")
