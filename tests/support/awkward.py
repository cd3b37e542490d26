"""Generate an extract with a high rate of edge cases.

All data is synthetic, including the malformed periods, forms and amounts. Values are sampled from short
lists to produce duplicate keys, tied timestamps, a hot key (data skew) and frequent nulls in any column.
"""

import random
from datetime import datetime, timedelta

from erario.schemas import RETURN_AMOUNTS, SUBMISSION_RECORDS

MAX_MONEY = "9999999999999.99"
MAX_TOTAL = "999999999999999999.99"
TAXPAYERS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 0, -8]
PERIODS = ["202411", "202412", "202501", "202502", "202503", "202505"]
INVALID_PERIODS = [
    "",
    "2025",
    "20251",
    "202500",
    "202513",
    "0202502",
    "202502 ",
    "2025-2",
    "000012",
    "202502\n",
    "２０２５０２",
]
INVALID_MAGNITUDES = [
    "s/d",
    "1,5",
    "1e3",
    ".5",
    "5.",
    "+5",
    "-4.25",
    "1 2",
    "12\n",
    "٣",
    "1" * 19,
    MAX_TOTAL + "5",
]
MAGNITUDES = ["12.50", "0", "0007.125", "3.004", "25", "8.5 "]


class RandomDataGenerator(random.Random):
    def one(self, *values, null=0.06):
        return None if self.random() < null else self.choice(values)

    def mostly(self, common_values, rare_values, rate=0.08):
        return self.one(
            *(rare_values if self.random() < rate else common_values), null=rate / 3
        )

    def money(self):
        return self.mostly(
            ["0", "10", "10", "25.50", "99.99", "1200", "-3.33"],
            [MAX_MONEY, f"-{MAX_MONEY}"],
        )

    def time(self, start="2024-12-01", days=(0, 30, 31, 45, 46, 90, 200, 500)):
        offset = timedelta(days=self.choice(days), hours=self.choice([0, 0, 6, 12, 23]))
        return self.one(
            datetime.fromisoformat(start)
            + offset
            + timedelta(microseconds=self.choice([0, 0, 0, 1]))
        )

    def rows(self, count, row_factory):
        rows = [row_factory(self) for _ in range(count)]
        rows += self.choices(rows, k=count // 12)
        self.shuffle(rows)
        return rows


def _random_version(dice):
    period = dice.choice(PERIODS)
    return {
        "cuit": dice.one(*TAXPAYERS),
        "anticipo": dice.mostly([period], INVALID_PERIODS, 0.15),
        "numero_rectificativa": dice.one(0, 0, 0, 1, 1, 3, -1),
        "fecha_presentacion": dice.time(),
        "anticipo_fecha": dice.one(f"{period[:4]}-{period[4:]}-01"),
        "anio": dice.mostly([int(period[:4])], [2023]),
        "numero_cuota": dice.mostly([int(period[4:])], [2, 13]),
    }


def _random_header(dice):
    return {
        **_random_version(dice),
        **{name: dice.money() for name in RETURN_AMOUNTS},
        "transaccion_afip": dice.one(*range(90), 999),
        "tipo_contri": dice.one("Convenio", "Convenio", "Local", "convenio"),
        "razon_social": dice.one("A", "Ñ", "a"),
        "fecha_vencimiento": dice.time(),
        "cm04": dice.one("S", "S", "S", "N"),
        "ultima_presentacion": dice.one("S", "N"),
    }


def _random_line(dice):
    return {
        **_random_version(dice),
        "actividad": dice.one(10, 20, 0, null=0.03),
        "tipo_contrib": dice.mostly(["Convenio"], ["Local"]),
        "tratamiento": dice.mostly(["GRAVADO"], ["gravado", "GRAVADO ", ""]),
        "regimen": dice.mostly(["GENERAL"], ["ESPECIAL"]),
        "base_imponible": dice.money(),
        "alicuota_declarada": dice.one("0.0300", "0.0450", "0", "0.0005"),
        "impuesto": dice.money(),
        "base_imponible_art8": dice.one(dice.money(), null=0.6),
        "impuesto_art8": dice.one(dice.money(), null=0.6),
        "procesado_art8": dice.one("N", "N", "N", "S", "n"),
        "cod_grupo": dice.one(1, 2),
        "desc_grupo": dice.one("Granos", "GRANOS"),
        "cod_subgrupo": dice.one(10, 11),
    }


def _random_submission(dice, txn_id):
    statuses = (
        ("S", "S", "S", "C", "X") if txn_id < 70 else (None, None, "X", "s", "", "C")
    )
    return {
        "transaccion_afip": txn_id,
        "fecha_registro": dice.time(),
        "procesado": dice.mostly(["S"], ["N", "s"]),
        "procesado_analitic": dice.one(*statuses),
        "fecha_proceso_analitic": dice.time(days=(0, 30)),
    }


def _random_submission_records(dice, txn_id):
    def make_signed_amount(sign_col, magnitude_col):
        return {
            sign_col: dice.one("0", "0", "0", "1", " 1"),
            magnitude_col: dice.mostly(
                MAGNITUDES,
                [*INVALID_MAGNITUDES, "", "  ", " 7", *[MAX_TOTAL] * 6],
                0.06,
            ),
        }

    def make_cover():
        return {
            "cuit": dice.one(*TAXPAYERS, 55),
            "anticipo": dice.mostly(
                [f"{period}00" for period in PERIODS[1:]], INVALID_PERIODS, 0.2
            ),
            "formulario": dice.mostly(
                ["5800", "5824", "05866"],
                ["5825", "", "F5866", "5866 ", "9" * 25],
                0.15,
            ),
            "codigo_rectificativa": dice.one(0, 1, 2, 3),
        }

    def make_totals():
        return make_signed_amount(
            "signo_base_imponible_total", "base_imponible_total"
        ) | make_signed_amount("signo_impuesto_total", "impuesto_total")

    def make_amounts():
        record = {
            "jurisdiccion": dice.one(905, 905, 905, 901),
            **{name: dice.money() for name in RETURN_AMOUNTS},
        }
        for sign_col, magnitude_col in zip(
            SUBMISSION_RECORDS.names, SUBMISSION_RECORDS.names[1:]
        ):
            if sign_col.startswith("signo_") and magnitude_col in RETURN_AMOUNTS:
                record |= make_signed_amount(sign_col, magnitude_col)
        return record

    factories = {
        1: make_cover,
        2: lambda: {"articulo8": dice.one(0, 1, 2)},
        6: make_totals,
        15: make_amounts,
    }
    return [
        {"transaccion_afip": txn_id, "tipo_registro": record_type, **factory()}
        for record_type, factory in factories.items()
        for _ in range(
            dice.choice(
                [0, 1, 1, 1, 1, 1, 1, 2] if record_type < 6 else [0, 1, 1, 2, 2]
            )
        )
    ]


def _random_obligation(dice):
    return {
        "numero_obligacion_impuesto": dice.one(*range(60), 1, 1, 1),
        "anio": dice.one(2020, 2021, 2025, 2025),
        "numero_cuota": dice.mostly([0, 0, 1, 2], [100, -1]),
        "impuesto": dice.one(35, 35, 11),
        "concepto_obligacion": dice.one(10, 15, 15, 64),
        "clave_imponible": dice.one(*[7] * 15, *range(30)),
    }


def _random_movement(dice):
    return {
        **_random_obligation(dice),
        "cuit": dice.one(*TAXPAYERS),
        "concepto_cta_cte": dice.one(100, 100, 110, 200, 200, 3333, 9998, 9999),
        "debitos": dice.one(dice.money(), null=0.3),
        "creditos": dice.one("0", "-10", "-25.50", "-1200", "4", null=0.3),
        "fecha_movimiento": dice.time(days=(0, 30, 31, 200, 426, 427, 500)),
        "fecha_vencimiento": dice.time(days=(0, 61, 62, 336, 337, 426, 427)),
    }


def _random_snapshots(dice):
    item = {**_random_obligation(dice), "plan_facilidad": dice.one(*range(40))}
    return [
        {
            **item,
            "fecha_corte": dice.time(),
            "importe_plan_facilidad": dice.one("10", "10", "20.50", MAX_MONEY),
        }
        for _ in range(dice.randint(1, 7))
    ]


def _random_plan_record(dice):
    return {
        "plan_facilidad": dice.one(*range(45)),
        "registro": dice.choice(["cabecera", "detalle", "detalle", "Detalle"]),
        "cuit": dice.one(*range(60)),
        "fecha_generacion": dice.time(days=(0,)),
    }


def _random_calendar_entry(dice):
    return {
        "contribuyente": dice.one(*range(12)),
        "impuesto": dice.mostly([35], [11]),
        "concepto_obligacion": dice.mostly([15], [10]),
        "anio": dice.mostly([2024, 2025, 2025], [0]),
        "numero_cuota": dice.one(0, 1, 2, 3, 4, 5, 11, 12),
        "fecha_primer_vencimiento": dice.mostly(["2025-01-15"], ["2025-01-16"], 0.2),
    }


def _random_withholding(dice):
    return {
        "cuit_a": dice.one(*TAXPAYERS, 70),
        "cuit_agente": dice.one(*TAXPAYERS[:8], 71),
        "fecha_retencion": dice.time(),
        "importe": dice.money(),
    }


def _random_inspection(dice):
    return {
        "cuit_transportista": dice.one(*TAXPAYERS, 80),
        "puesto_control": dice.one(1, 1, 2, 0),
        "fecha_relevamiento": dice.choice(
            [dice.time(), dice.time("2014-12-30", days=(0, 1, 2))]
        ),
        "actividad": dice.one("áridos", "áridos ", "ÁRIDOS", ""),
        "producto": dice.one(10, 11, 35, 36, 99),
        "km_recorridos": dice.one("0", "200", "200", "-200", "33.33"),
        "km_base_calculo": dice.money(),
        "kg_base_calculo": dice.mostly(
            ["201", "199", "200", "205"], ["1", "-201", MAX_MONEY]
        ),
        "fecha_ticket": dice.time(),
    }


def generate_edge_case_tables(seed):
    """Generate rows for all twelve tables, keyed by table name."""
    dice = RandomDataGenerator(seed)
    tax_ids = [1, 2, 3, 3, 4, 5, 0, -8, 9, None]
    entries = [
        ("impuesto", 35, "Ingresos"),
        ("concepto", 10, "Anual"),
        ("concepto", 15, None),
    ]
    entries += [
        ("producto", code, name)
        for code, name in [(10, "Arena"), (11, "Arena"), (35, "arena"), (36, None)]
    ]
    records = [
        record
        for txn_id in [*range(60, 400), None]
        for record in _random_submission_records(dice, txn_id)
    ]
    snapshots = [
        snapshot for history in dice.rows(90, _random_snapshots) for snapshot in history
    ]
    return {
        "filings": dice.rows(260, _random_header),
        "filing_lines": dice.rows(700, _random_line),
        "submissions": [
            _random_submission(dice, txn_id) for txn_id in dice.sample(range(390), 385)
        ],
        "submission_records": dice.sample(records, len(records)),
        "persons": [
            {
                "sujeto_id": person_id,
                "cuit": cuit,
                "razon_social": dice.one("Ñu ", None),
                "nombre": dice.one("Io", None),
            }
            for person_id, cuit in enumerate(tax_ids)
        ],
        "due_calendar": dice.rows(300, _random_calendar_entry),
        "ledger": [
            {**row, "cta_cte_id": index - 5}
            for index, row in enumerate(dice.rows(600, _random_movement))
        ],
        "plan_snapshots": dice.sample(snapshots, len(snapshots)),
        "plan_records": dice.rows(140, _random_plan_record),
        "withholdings": dice.rows(200, _random_withholding),
        "inspections": dice.rows(400, _random_inspection),
        "code_dictionary": [
            dict(zip(("catalogo", "codigo", "descripcion"), entry)) for entry in entries
        ],
    }
