"""Decoding and aggregation of raw submission records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import any_of, holds, map_code, all_not_null
from erario.functions.money import SignedAmount, fit, overflows_type
from erario.functions.periods import extract_period
from erario.operators.joins import join_on
from erario.operators.versions import greatest_per_key
from erario.schemas import RETURN_AMOUNTS, MONEY_TOTAL

TRANSACTION = "transaccion_afip"
COVER_FIELDS = ("cuit", "anticipo", "formulario", "codigo_rectificativa")

# Amounts stored as separate sign and magnitude columns, keyed by target header column.
SIGNED_AMOUNTS = {
    "impuesto_determinado": SignedAmount("signo_impuesto", "impuesto_determinado"),
    "percepciones_soportadas": SignedAmount(
        "signo_percepciones_soportadas", "percepciones_soportadas"
    ),
    "percepciones_deducir": SignedAmount(
        "signo_percepciones_deducir", "percepciones_deducir"
    ),
    "retenciones_bancarias": SignedAmount(
        "signo_retenciones_banc", "retenciones_bancarias"
    ),
    "retenciones": SignedAmount("signo_retenciones", "retenciones"),
}
COUNTRY_TOTALS = {
    "base_imponible_pais": SignedAmount(
        "signo_base_imponible_total", "base_imponible_total"
    ),
    "impuesto_pais": SignedAmount("signo_impuesto_total", "impuesto_total"),
}


def filter_by_layout(records: DataFrame, layout: int) -> DataFrame:
    """Return the records with the given record layout (`tipo_registro`)."""
    return records.filter(F.col("tipo_registro") == layout)


def is_amounts_record_of(jurisdiction: int) -> Column:
    """Return a predicate that matches amounts records for the jurisdiction."""
    return (F.col("tipo_registro") == codes.AMOUNTS_RECORD) & (
        F.col("jurisdiccion") == jurisdiction
    )


def year_to_date_flag() -> Column:
    """Map a regime record's `articulo8` to the header's `cm04` flag. Only an explicit 0 means monthly amounts."""
    return map_code("articulo8", {0: codes.NO}, default=codes.YES)


def covers(records: DataFrame) -> DataFrame:
    """Return the taxpayer, period, form and amendment code from each transaction's cover record.

    Multiple cover records are deduplicated by keeping the greatest, ordered by `COVER_FIELDS`.
    """
    deduplicated = greatest_per_key(
        filter_by_layout(records, codes.COVER_RECORD), [TRANSACTION], COVER_FIELDS
    )
    return deduplicated.select(TRANSACTION, *COVER_FIELDS).withColumn(
        "anticipo", extract_period("anticipo")
    )


def regimes(records: DataFrame) -> DataFrame:
    """Aggregate regime records per transaction into a count and `cm04`, which is valid only if the count is 1."""
    return (
        filter_by_layout(records, codes.REGIME_RECORD)
        .groupBy(TRANSACTION)
        .agg(F.count("*").alias("regimes"), F.max("articulo8").alias("articulo8"))
        .select(TRANSACTION, "regimes", year_to_date_flag().alias("cm04"))
    )


def aggregate_signed_totals(records: DataFrame) -> DataFrame:
    """Sum the country-wide totals records per transaction, flagging invalid or overflowing totals as `bad_total`.

    The sum ignores invalid amounts just as it ignores nulls, so a separate flag is needed to detect them.
    """
    return (
        filter_by_layout(records, codes.TOTALS_RECORD)
        .groupBy(TRANSACTION)
        .agg(*_country_totals())
    )


def _country_totals() -> list[Column]:
    is_totals_record = F.col("tipo_registro") == codes.TOTALS_RECORD
    sums = {
        name: F.sum(F.when(is_totals_record, amount.value()))
        for name, amount in COUNTRY_TOTALS.items()
    }
    has_invalid_amount = F.bool_or(
        is_totals_record
        & any_of(amount.is_invalid() for amount in COUNTRY_TOTALS.values())
    )
    has_invalid_total = has_invalid_amount | any_of(
        overflows_type(amount, MONEY_TOTAL) for amount in sums.values()
    )
    return [
        *(fit(amount, MONEY_TOTAL).alias(name) for name, amount in sums.items()),
        has_invalid_total.alias("bad_total"),
    ]


def summarize_records(records: DataFrame, jurisdiction: int) -> DataFrame:
    """Compute the `covers`, `regimes` and `aggregate_signed_totals` columns plus `bad_amount` in one aggregation.

    Only transactions with both a cover record and an amounts record for the jurisdiction are returned.
    """
    is_cover, is_regime = (
        F.col("tipo_registro") == layout
        for layout in (codes.COVER_RECORD, codes.REGIME_RECORD)
    )
    has_invalid_amount = any_of(
        amount.is_invalid() for amount in SIGNED_AMOUNTS.values()
    )
    return (
        records.filter(
            (F.col("tipo_registro") != codes.AMOUNTS_RECORD)
            | is_amounts_record_of(jurisdiction)
        )
        .groupBy(TRANSACTION)
        .agg(
            F.max(F.when(is_cover, F.struct(*COVER_FIELDS))).alias("cover"),
            F.max(
                F.when(is_amounts_record_of(jurisdiction), holds(has_invalid_amount))
            ).alias("bad_amount"),
            F.count_if(is_regime).alias("regimes"),
            F.max(F.when(is_regime, year_to_date_flag())).alias("cm04"),
            *_country_totals(),
        )
        .filter(all_not_null("cover", "bad_amount"))
        .select("*", "cover.*")
        .withColumn("anticipo", extract_period("anticipo"))
        .drop("cover")
    )


def declared_amounts(records: DataFrame, jurisdiction: int) -> DataFrame:
    """Decode the jurisdiction's amounts records to decimals, setting `bad_amount` if any amount is invalid."""
    decoded_columns = {name: amount.value() for name, amount in SIGNED_AMOUNTS.items()}
    has_invalid_amount = any_of(
        amount.is_invalid() for amount in SIGNED_AMOUNTS.values()
    )
    return (
        records.filter(is_amounts_record_of(jurisdiction))
        .withColumns({**decoded_columns, "bad_amount": has_invalid_amount})
        .select(TRANSACTION, *RETURN_AMOUNTS, "bad_amount")
    )


def join_submission_records(
    submissions: DataFrame, records: DataFrame, jurisdiction: int
) -> DataFrame:
    """Inner join the jurisdiction's decoded amounts to their submissions, returning one row per amounts record."""
    return join_on(
        declared_amounts(records, jurisdiction).drop("bad_amount"),
        submissions,
        [TRANSACTION],
        "inner",
    )
