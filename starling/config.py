"""Fixed domains and defaults shared by the jobs."""

from __future__ import annotations

import datetime as _dt

# Cell texts that a CSV reader treats as a missing value (the pandas default NA list).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The eight order statuses that cleaning keeps.
ORDER_STATUSES = (
    "delivered", "invoiced", "shipped", "processing", "unavailable", "canceled", "created",
    "approved",
)

# The five payment types that cleaning keeps.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Domain of the sale indicator (junk) dimension: sequences 1-29, installments 0-24.
INDICATOR_SEQUENCES = (1, 29)
INDICATOR_INSTALLMENTS = (0, 24)

# Validity sentinel of open (current) versions, and the two flag values.
OPEN_END = _dt.datetime(9999, 12, 31, 23, 59, 59)
CURRENT = "is_current"
EXPIRED = "is_expired"

# Default calendar of the date dimension.
CALENDAR_START = _dt.date(2016, 1, 1)
CALENDAR_END = _dt.date(2025, 12, 31)

# Load time used when a caller gives none; jobs take an explicit as_of.
DEFAULT_AS_OF = _dt.datetime(2019, 7, 1, 0, 0, 0)

# Rows per page of batched fact loads (the page numbering report uses it).
FACT_PAGE_SIZE = 10_000

# The raw extracts and their file names.
RAW_TABLES = (
    "raw_geolocation", "raw_customers", "raw_sellers", "raw_products", "category_translation",
    "raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews", "review_lines",
)
