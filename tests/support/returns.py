"""Row builders for a valid tax return, with fields that each test can override."""


def version(period, amendment=0, filed_at="2025-06-30", cuit=1):
    """Build the fields shared by a header and its lines."""
    return {
        "cuit": cuit,
        "anticipo": period,
        "anio": int(period[:4]),
        "numero_cuota": int(period[4:]),
        "numero_rectificativa": amendment,
        "fecha_presentacion": filed_at,
    }


def header(*args, **changes):
    """Build a year-to-date header for submission 1."""
    return {
        **version(*args),
        "transaccion_afip": 1,
        "tipo_contri": "Convenio",
        "cm04": "S",
        **changes,
    }


def line(*args, base, **changes):
    """Build an unconverted line whose tax equals its taxable base."""
    defaults = {
        "actividad": 10,
        "tipo_contrib": "Convenio",
        "tratamiento": "GRAVADO",
        "regimen": "GENERAL",
    }
    return {
        **version(*args),
        **defaults,
        "base_imponible": base,
        "impuesto": base,
        "procesado_art8": "N",
        **changes,
    }


def submission(txn_id=1, status=None, **changes):
    """Build a submission that has completed upstream processing."""
    defaults = {
        "transaccion_afip": txn_id,
        "fecha_registro": "2025-04-10",
        "procesado": "S",
    }
    return {**defaults, "procesado_analitic": status, **changes}


def record(record_type, txn_id=1, **fields):
    """Build a raw submission record of the given type."""
    return {"transaccion_afip": txn_id, "tipo_registro": record_type, **fields}


def cover(txn_id=1, **changes):
    """Build a cover record that is eligible for loading."""
    defaults = {
        "cuit": 1,
        "anticipo": "20250300",
        "formulario": "5866",
        "codigo_rectificativa": 0,
    }
    return record(1, txn_id, **{**defaults, **changes})


def amounts(txn_id=1, **changes):
    """Build an amounts record for the home jurisdiction."""
    defaults = {
        "jurisdiccion": 905,
        "signo_impuesto": "0",
        "impuesto_determinado": "10",
    }
    return record(15, txn_id, **{**defaults, **changes})
