"""Tax credit carryforward between monthly returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.money import clamp_non_negative, zero_if_null
from erario.functions.periods import is_valid_period, period_to_month_index
from erario.operators.joins import join_on
from erario.operators.versions import AMENDMENT, get_latest_amendments
from erario.plans.returns.current import get_current_headers
from erario.schemas import GRAND_TOTAL, RETURN_KEY
from erario.sources.tables import scan_table

CREDIT_BROUGHT_FORWARD = "saldo_favor"
CREDIT_CARRIED_FORWARD = "diferencia_favor_contri"
TAX_PAYABLE = "diferencia_favor_fisco"


def credit_carry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current returns that claim more credit than the prior month had carried forward as of their filing time."""
    filings = scan_table(spark, data_dir, "filings").filter(is_valid_period("anticipo"))
    join_keys = ["cuit", "month"]
    month_index = period_to_month_index("anticipo")
    claims = get_current_headers(
        filings, "fecha_presentacion", CREDIT_BROUGHT_FORWARD
    ).withColumn("month", month_index)
    # Claims are unique per taxpayer and month, so each prior-month header matches at most one.
    prior_headers_as_of_claim = join_on(
        filings.withColumn("month", month_index + 1),
        claims.select(*join_keys, F.col("fecha_presentacion").alias("claimed_at")),
        join_keys,
        "left_semi",
        where=F.col("fecha_presentacion") <= F.col("claimed_at"),
    )
    prior_returns = get_latest_amendments(
        prior_headers_as_of_claim, join_keys, [CREDIT_CARRIED_FORWARD]
    ).withColumnRenamed(AMENDMENT, "prior_amendment")
    available_credit = zero_if_null(CREDIT_CARRIED_FORWARD)
    return (
        claims.join(prior_returns, join_keys, "left")
        .withColumns(
            {
                "available": available_credit,
                "excess": F.col(CREDIT_BROUGHT_FORWARD) - available_credit,
            }
        )
        .filter(F.col("excess") > 0)
        .select(
            *RETURN_KEY,
            AMENDMENT,
            "prior_amendment",
            CREDIT_BROUGHT_FORWARD,
            "available",
            "excess"
        )
    )


def credit_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute credit carryforward and tax payable from current returns, propagating amendments to later months.

    Window functions avoid iterating over months: cumulative tax paid is the running maximum of the cumulative
    net amount, floored at zero, and the credit is that value minus the cumulative net amount.
    """
    headers = get_current_headers(
        scan_table(spark, data_dir, "filings"),
        CREDIT_BROUGHT_FORWARD,
        TAX_PAYABLE,
        CREDIT_CARRIED_FORWARD,
    )
    period_window = Window.partitionBy("cuit").orderBy("anticipo")
    balances = (
        headers.withColumn(
            "net",
            zero_if_null(TAX_PAYABLE)
            - zero_if_null(CREDIT_CARRIED_FORWARD)
            + zero_if_null(CREDIT_BROUGHT_FORWARD),
        )
        .withColumn("running", F.sum("net").over(period_window))
        .withColumn(
            "credit_out",
            clamp_non_negative(F.max("running").over(period_window)) - F.col("running"),
        )
        .withColumn("credit_in", zero_if_null(F.lag("credit_out").over(period_window)))
        .withColumn("payable", clamp_non_negative(F.col("net") - F.col("credit_in")))
    )
    amount_columns = ("net", "credit_in", "payable", "credit_out")
    return balances.select(
        *RETURN_KEY, *(F.col(name).cast(GRAND_TOTAL) for name in amount_columns)
    )
