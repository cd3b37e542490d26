"""Predict the load weight of an inspected truck."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.logic import all_not_null
from erario.functions.money import clamp_non_negative
from erario.functions.periods import timestamp_ntz_literal
from erario.models.learning import clip, smoothed_mean
from erario.operators.joins import join_on
from erario.operators.quantiles import exact_quantiles
from erario.plans.freight.indicators import CARRIER, CHECKPOINT, INSPECTED_AT, KILOS
from erario.sources.scratch import materialize
from erario.sources.tables import scan_table

# Clip each load to between about half and double its product's median; values beyond that are likely scale errors.
MAX_DEVIATION = 0.7
CARRIER_PRIOR_WEIGHT = 1.0


def freight_weight_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the load of each inspection that has no recorded weight or is dated on or after `cutoff`.

    On a log scale, the prediction is the product's median load plus a carrier effect. An unknown product falls
    back to the carrier's mean load, and to the overall mean if the carrier is also unknown.
    The model trains only on inspections with a recorded weight before the cutoff.
    """
    inspections = scan_table(spark, data_dir, "inspections")
    weighed = inspections.filter(
        all_not_null(KILOS) & (F.col(INSPECTED_AT) < timestamp_ntz_literal(cutoff))
    )
    training_df = weighed.select(
        CARRIER, "producto", F.log1p(clamp_non_negative(KILOS)).alias("load")
    )
    product_medians = materialize(
        exact_quantiles(
            training_df, ["producto"], "load", {"product_load": Fraction(1, 2)}
        )
    )

    deviation = clip(F.col("load") - F.col("product_load"), MAX_DEVIATION)
    carrier_stats = materialize(
        join_on(training_df, product_medians, ["producto"], nulls_match=True)
        .groupBy(CARRIER)
        .agg(
            smoothed_mean(
                F.sum(deviation), F.count("*"), 0.0, CARRIER_PRIOR_WEIGHT
            ).alias("carrier_effect"),
            F.avg(F.col("product_load") + deviation).alias("carrier_load"),
        )
    )
    overall_load = carrier_stats.agg(F.zeroifnull(F.avg("carrier_load"))).scalar()
    log_load = F.coalesce(
        F.col("product_load") + F.zeroifnull("carrier_effect"),
        "carrier_load",
        overall_load,
    )
    predicted_kg = F.greatest(F.expm1(log_load), F.lit(0.0))
    return (
        inspections.filter(
            F.col(KILOS).isNull()
            | (F.col(INSPECTED_AT) >= timestamp_ntz_literal(cutoff))
        )
        .transform(join_on, product_medians, ["producto"])
        .transform(join_on, carrier_stats, [CARRIER])
        .select(
            CARRIER,
            CHECKPOINT,
            INSPECTED_AT,
            "producto",
            KILOS,
            predicted_kg.alias("predicted_kg"),
        )
    )
