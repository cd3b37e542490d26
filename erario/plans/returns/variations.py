"""Period-over-period changes in tax return lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.logic import holds, all_not_null
from erario.operators.versions import AMENDMENT, period_deltas, add_previous_values
from erario.plans.returns.current import current_lines
from erario.schemas import SERIES_KEY
from erario.sources.tables import scan_table

COMPARED_COLUMNS = ("base_imponible", "alicuota_declarada", "impuesto")
PREVIOUS_COLUMNS = {
    "fecha_presentacion": "fecha_pres_anterior",
    **{name: f"{name}_anterior" for name in COMPARED_COLUMNS},
}
DESCRIPTIVE_COLUMNS = (
    "anticipo_fecha",
    "anio",
    "numero_cuota",
    "cod_grupo",
    "desc_grupo",
    "cod_subgrupo",
    "desc_subgrupo",
)


def comparison_columns(*measures: str) -> list[str]:
    """Return the current, previous and delta column names for each measure."""
    return [
        f"{measure}{suffix}"
        for measure in measures
        for suffix in ("", "_anterior", "_delta")
    ]


def line_variations(
    lines: DataFrame, initial_values: Column | None = None
) -> DataFrame:
    """Return current lines with the previous filed period's base, rate, tax and filing time, plus the deltas.

    If `lines` starts partway through a series, the `initial_values` struct supplies its first row's previous values.
    """
    lagged = add_previous_values(
        current_lines(lines), SERIES_KEY, "anticipo", PREVIOUS_COLUMNS, initial_values
    )
    return lagged.withColumns(
        {
            f"{name}_delta": F.col(name) - F.col(PREVIOUS_COLUMNS[name])
            for name in COMPARED_COLUMNS
        }
    )


def filing_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest amendment of each return line with the same line's previous filed period.

    The previous period is the last one in which the series was filed, even across gaps and year boundaries.
    """
    return line_variations(scan_table(spark, data_dir, "filing_lines")).select(
        *SERIES_KEY,
        "anticipo",
        AMENDMENT,
        *DESCRIPTIVE_COLUMNS,
        *comparison_columns(*COMPARED_COLUMNS),
        "fecha_presentacion",
        "fecha_pres_anterior",
    )


def largest_tax_drops(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the `top` lines with the largest tax decrease per period and sector, including ties at the cutoff."""
    lines = current_lines(
        scan_table(spark, data_dir, "filing_lines"), "impuesto", "cod_grupo"
    )
    # Filtering on the rank lets Spark apply a per-task top-N limit before the shuffle.
    rank_window = Window.partitionBy("anticipo", "cod_grupo").orderBy("impuesto_delta")
    return (
        period_deltas(lines, SERIES_KEY, "anticipo", ["impuesto"])
        .filter(F.col("impuesto_delta") < 0)
        .withColumn("drop_rank", F.rank().over(rank_window))
        .filter(F.col("drop_rank") <= top)
        .select(
            *SERIES_KEY,
            "anticipo",
            "cod_grupo",
            *comparison_columns("impuesto"),
            "drop_rank",
        )
    )


def cumulative_base_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each converted line's year-to-date base with the previous one and flag decreases within a year."""
    base_col = "base_imponible_art8"
    previous_base_col = "base_imponible_art8_anterior"
    lines = current_lines(scan_table(spark, data_dir, "filing_lines"), base_col)
    is_same_year = F.substring("anticipo", 1, 4) == F.substring(
        "anticipo_anterior", 1, 4
    )
    is_decrease = holds(is_same_year & (F.col(base_col) < F.col(previous_base_col)))
    return (
        add_previous_values(
            lines,
            SERIES_KEY,
            "anticipo",
            {base_col: previous_base_col, "anticipo": "anticipo_anterior"},
        )
        .filter(all_not_null(base_col))
        .select(
            *SERIES_KEY,
            "anticipo",
            base_col,
            previous_base_col,
            "anticipo_anterior",
            is_decrease.alias("falls"),
        )
    )
