"""Apportionment of multi-jurisdiction taxpayers' tax base between this jurisdiction and the others."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.logic import all_not_null
from erario.functions.money import share, total
from erario.operators.versions import get_latest_amendments
from erario.plans.returns.current import original_amount, is_multi_jurisdiction
from erario.schemas import RETURN_MONTH_KEY, VERSION_KEY
from erario.sources.tables import scan_tables

COUNTRY_BASE = "base_imponible_pais"


def base_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the country-wide tax base that each current return allocates to this jurisdiction.

    `usual_share` is the taxpayer's lower median share for the year, and `months` is the number of months it covers.
    """
    filings, lines = scan_tables(spark, data_dir, "filings", "filing_lines")
    current_headers = get_latest_amendments(
        filings.filter(all_not_null(*VERSION_KEY)),
        RETURN_MONTH_KEY,
        ["tipo_contri", COUNTRY_BASE],
    )
    local_bases = lines.groupBy(*VERSION_KEY).agg(
        total(original_amount("base_imponible")).alias("own_base")
    )
    taxpayer_year_window = Window.partitionBy("cuit", "anio")
    median_share = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY share) OVER (PARTITION BY cuit, anio)"
    )
    return (
        current_headers.filter(is_multi_jurisdiction() & (F.col(COUNTRY_BASE) > 0))
        .join(local_bases.filter(all_not_null("own_base")), list(VERSION_KEY))
        .select(
            *VERSION_KEY,
            "own_base",
            COUNTRY_BASE,
            share("own_base", COUNTRY_BASE).alias("share")
        )
        .withColumns(
            {
                "months": F.count("*").over(taxpayer_year_window),
                "usual_share": median_share,
            }
        )
    )
