"""Tax administration code constants and default job parameters."""

from datetime import datetime

# Values used by all yes/no flags.
YES = "S"
NO = "N"

# Submission load statuses. Any other value, including null, means no load has been attempted.
STATUS_LOADED = "C"
STATUS_ALREADY_LOADED = "S"
STATUS_FAILED = "X"
DONE_STATUSES = (STATUS_LOADED, STATUS_ALREADY_LOADED)

# Raw record layouts within a submission.
COVER_RECORD = 1
REGIME_RECORD = 2
TOTALS_RECORD = 6
AMOUNTS_RECORD = 15

# Header load filters: taxpayer type, jurisdiction, first period and inclusive form number ranges.
MULTI_JURISDICTION = "Convenio"
HOME_JURISDICTION = 905
FIRST_LOAD_PERIOD = 202501
RETURN_FORM_RANGES = ((5800, 5824), (5850, 5852), (5862, 5863), (5866, 5867))

# Sign flag that marks a negative amount in a raw record.
NEGATIVE_SIGN = "1"

# Tax and concept codes for the monthly return, and the concept code for yearly obligations.
MONTHLY_RETURN_TAX = 35
MONTHLY_RETURN_CONCEPT = 15
YEARLY_CONCEPT = 10

# Ledger movement types: debts and their adjustments, technical entries, and payment plan credits.
ASSESSMENT_KINDS = (100, 110)
TECHNICAL_KINDS = (9998, 9999)
PLAN_CREDIT_KIND = 3333
PLAN_CREDIT_LABEL = "Acogimiento plan de pago"

# Payment plan record types.
PLAN_HEADER = "cabecera"
PLAN_DETAIL = "detalle"

# Catalog names in the code dictionary.
TAX_CATALOG = "impuesto"
CONCEPT_CATALOG = "concepto"
PRODUCT_CATALOG = "producto"

# Exclusive lower bounds for the ledger years and inspection dates included in reports.
LEDGER_CUTOFF_YEAR = 2020
FREIGHT_CUTOFF_DATE = datetime(2014, 12, 31)

# Default run time and valuation date. Fixed so that reruns are reproducible.
DEFAULT_RUN_TIME = datetime(2026, 2, 1)
