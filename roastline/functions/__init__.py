"""Column expressions that clean and parse the raw text feeds.

All of them are built from native Spark SQL functions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from roastline.functions.text import clean, trimmed
from roastline.functions.parse import (
    card_expiry, card_number, initial, month_label, packaging_parts, plain_int, price, rounded_int,
    timestamp_from_text,
)
from roastline.functions.dates import add_months, as_timestamp, month_start, year_start

__all__ = [
    "clean", "trimmed", "card_expiry", "card_number", "initial", "month_label",
    "packaging_parts", "plain_int", "price", "rounded_int", "timestamp_from_text",
    "add_months", "as_timestamp", "month_start", "year_start",
]
