"""Approximate distinct counts of taxpayers and accounts in the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.aggregates import rollup_with_subtotals
from erario.plans.ledger.movements import ACCOUNT, scan_movements

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def approx_active_taxpayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movements and approximate distinct taxpayers and accounts by tax and year, by tax, and overall.

    HLL sketches are built once at the finest grain and merged to compute the subtotals.
    """
    sketch_columns = {"taxpayers": "cuit", "accounts": ACCOUNT}
    sketches = (
        scan_movements(spark, data_dir)
        .groupBy("impuesto", "anio")
        .agg(
            F.count("*").alias("movements"),
            *(
                F.hll_sketch_agg(column, SKETCH_LG_CONFIG_K).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    return rollup_with_subtotals(
        sketches,
        {"impuesto": "tax", "anio": "tax_year"},
        F.sum("movements").alias("movements"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_columns
        ),
    )
