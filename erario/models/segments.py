"""Cluster taxpayers by size and filing behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import share
from erario.functions.periods import days_between
from erario.operators.versions import AMENDMENT
from erario.sources.scratch import materialize
from erario.sources.tables import scan_table

FEATURES = ("periods", "amended_share", "late_share", "log_tax")


def build_filing_features(filings: DataFrame) -> DataFrame:
    """Compute per-taxpayer features: periods filed, the shares of amendments and late filings, and log mean tax."""
    filing_count = F.count("*")
    tax_col = "impuesto_determinado"
    is_late = days_between("fecha_vencimiento", "fecha_presentacion") > 0
    return (
        filings.filter(F.col("cuit").isNotNull())
        .groupBy("cuit")
        .agg(
            F.count_distinct("anticipo").alias("periods"),
            share(F.count_if(F.col(AMENDMENT) > 0), filing_count).alias(
                "amended_share"
            ),
            share(F.count_if(is_late), filing_count).alias("late_share"),
            F.log1p(
                F.greatest(share(F.sum(tax_col), F.count(tax_col)), F.lit(0.0))
            ).alias("log_tax"),
        )
    )


def taxpayer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each taxpayer's filing features and k-means `segment`. Features are standardized to weigh equally."""
    taxpayers = materialize(
        build_filing_features(scan_table(spark, data_dir, "filings"))
    )
    if taxpayers.isEmpty():
        return taxpayers.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(taxpayers)
        .transform(taxpayers)
        .select(*taxpayers.columns, "segment")
    )
