"""Schemas and key columns of the input tables."""

from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
RATE = DecimalType(7, 4)
MONEY = DecimalType(15, 2)
QUANTITY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(20, 2)
GRAND_TOTAL = DecimalType(38, 2)
CENT = Decimal("0.01")

# Keys of a monthly return, by period string or by year and month.
RETURN_KEY = ("cuit", "anticipo")
RETURN_MONTH_KEY = ("cuit", "anio", "numero_cuota")
# Key of one version of a return, and the join key between lines and headers.
VERSION_KEY = (*RETURN_MONTH_KEY, "numero_rectificativa")
# Key of a header. The same version may have been submitted more than once.
HEADER_KEY = (*RETURN_KEY, "numero_rectificativa", "transaccion_afip")
# Key of a line's time series across periods.
SERIES_KEY = ("cuit", "actividad", "tipo_contrib", "tratamiento", "regimen")
# Key of a line within its version, and the full composite key of a line.
LINE_ITEM_KEY = ("actividad", "tratamiento", "regimen")
LINE_KEY = (*RETURN_KEY, "numero_rectificativa", *LINE_ITEM_KEY)
# Key of an obligation covered by a payment plan.
PLAN_ITEM_KEY = (
    "plan_facilidad",
    "numero_obligacion_impuesto",
    "anio",
    "numero_cuota",
    "impuesto",
    "concepto_obligacion",
    "numero_rectificativa",
)
# Key of a taxpayer's account in one fiscal year.
ACCOUNT_YEAR_KEY = ("cuit", "clave_imponible", "anio")


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LEDGER = schema(
    cta_cte_id=ID,
    cuit=ID,
    clave_imponible=ID,
    numero_obligacion_impuesto=ID,
    numero_asiento=ID,
    anio=INT,
    numero_cuota=INT,
    periodo=INT,
    impuesto=INT,
    concepto_obligacion=INT,
    concepto_cta_cte=INT,
    subconcepto_cta_cte=INT,
    debitos=MONEY,
    creditos=MONEY,
    fecha_movimiento=TIME,
    fecha_movimiento_pago=TIME,
    fecha_presentacion=TIME,
    fecha_vencimiento=TIME,
    vencimiento=TIME,
    imp_descr=TEXT,
    concepto_descr=TEXT,
    cto_cta_descr=TEXT,
    subconcepto_descr=TEXT,
    razon_social=TEXT,
)

# Amount columns that a return declares for one jurisdiction, in schema order.
RETURN_AMOUNTS = (
    "impuesto_determinado",
    "saldo_favor",
    "percepciones_soportadas",
    "compensacion_percepcion",
    "percepciones_deducir",
    "retenciones_bancarias",
    "retenciones",
    "percepciones_aduaneras",
    "recargo_intereses",
    "otros_debitos",
    "creditos_anticipo",
    "pagos_no_bancarios",
    "otros_creditos",
    "diferencia_favor_fisco",
    "diferencia_favor_contri",
    "deposita_importe",
)

FILINGS = schema(
    cuit=ID,
    anticipo=TEXT,
    numero_rectificativa=INT,
    fecha_presentacion=TIME,
    transaccion_afip=ID,
    tipo_contri=TEXT,
    razon_social=TEXT,
    anticipo_fecha=DAY,
    anio=INT,
    numero_cuota=INT,
    **dict.fromkeys(RETURN_AMOUNTS, MONEY_TOTAL),
    base_imponible_pais=MONEY_TOTAL,
    impuesto_pais=MONEY_TOTAL,
    fecha_vencimiento=TIME,
    cm04=TEXT,
    ultima_presentacion=TEXT,
)

FILING_LINES = schema(
    cuit=ID,
    anticipo=TEXT,
    numero_rectificativa=INT,
    actividad=INT,
    tipo_contrib=TEXT,
    tratamiento=TEXT,
    regimen=TEXT,
    fecha_presentacion=TIME,
    base_imponible=MONEY,
    alicuota_declarada=RATE,
    impuesto=MONEY,
    base_imponible_art8=MONEY,
    impuesto_art8=MONEY,
    procesado_art8=TEXT,
    anticipo_fecha=DAY,
    anio=INT,
    numero_cuota=INT,
    cod_grupo=INT,
    desc_grupo=TEXT,
    cod_subgrupo=INT,
    desc_subgrupo=TEXT,
)

SUBMISSIONS = schema(
    transaccion_afip=ID,
    fecha_registro=TIME,
    procesado=TEXT,
    procesado_analitic=TEXT,
    fecha_proceso_analitic=TIME,
)

SUBMISSION_RECORDS = schema(
    transaccion_afip=ID,
    tipo_registro=INT,
    cuit=ID,
    anticipo=TEXT,
    formulario=TEXT,
    codigo_rectificativa=INT,
    articulo8=INT,
    signo_base_imponible_total=TEXT,
    base_imponible_total=TEXT,
    signo_impuesto_total=TEXT,
    impuesto_total=TEXT,
    jurisdiccion=INT,
    signo_impuesto=TEXT,
    impuesto_determinado=TEXT,
    saldo_favor=MONEY_TOTAL,
    signo_percepciones_soportadas=TEXT,
    percepciones_soportadas=TEXT,
    compensacion_percepcion=MONEY_TOTAL,
    signo_percepciones_deducir=TEXT,
    percepciones_deducir=TEXT,
    signo_retenciones_banc=TEXT,
    retenciones_bancarias=TEXT,
    signo_retenciones=TEXT,
    retenciones=TEXT,
    percepciones_aduaneras=MONEY_TOTAL,
    recargo_intereses=MONEY_TOTAL,
    otros_debitos=MONEY_TOTAL,
    creditos_anticipo=MONEY_TOTAL,
    pagos_no_bancarios=MONEY_TOTAL,
    otros_creditos=MONEY_TOTAL,
    diferencia_favor_fisco=MONEY_TOTAL,
    diferencia_favor_contri=MONEY_TOTAL,
    deposita_importe=MONEY_TOTAL,
)

PERSONS = schema(sujeto_id=ID, cuit=ID, razon_social=TEXT, nombre=TEXT)

DUE_CALENDAR = schema(
    contribuyente=ID,
    impuesto=INT,
    concepto_obligacion=INT,
    anio=INT,
    numero_cuota=INT,
    fecha_primer_vencimiento=TIME,
)

PLAN_SNAPSHOTS = schema(
    plan_facilidad=ID,
    numero_obligacion_impuesto=ID,
    anio=INT,
    numero_cuota=INT,
    impuesto=INT,
    concepto_obligacion=INT,
    numero_rectificativa=INT,
    fecha_corte=TIME,
    importe_plan_facilidad=MONEY,
    clave_imponible=ID,
)

PLAN_RECORDS = schema(plan_facilidad=ID, registro=TEXT, cuit=ID, fecha_generacion=TIME)

WITHHOLDINGS = schema(cuit_a=ID, cuit_agente=ID, fecha_retencion=TIME, importe=MONEY)

INSPECTIONS = schema(
    cuit_transportista=ID,
    puesto_control=INT,
    fecha_relevamiento=TIME,
    actividad=TEXT,
    producto=ID,
    km_recorridos=QUANTITY,
    km_base_calculo=QUANTITY,
    kg_base_calculo=QUANTITY,
    fecha_ticket=TIME,
)

CODE_DICTIONARY = schema(codigo=ID, catalogo=TEXT, descripcion=TEXT)

TABLE_SCHEMAS = {
    "ledger": LEDGER,
    "filings": FILINGS,
    "filing_lines": FILING_LINES,
    "submissions": SUBMISSIONS,
    "submission_records": SUBMISSION_RECORDS,
    "persons": PERSONS,
    "due_calendar": DUE_CALENDAR,
    "plan_snapshots": PLAN_SNAPSHOTS,
    "plan_records": PLAN_RECORDS,
    "withholdings": WITHHOLDINGS,
    "inspections": INSPECTIONS,
    "code_dictionary": CODE_DICTIONARY,
}
