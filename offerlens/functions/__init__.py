"""Column expressions shared by the operators (all Spark built-ins)."""

from offerlens.functions.columns import (
    all_segments, amount, cell_text, first_carrier, form_code, form_date,
    is_local_datetime, path_value, price_label, segment_count, sort_key,
)

__all__ = [
    "all_segments", "amount", "cell_text", "first_carrier", "form_code", "form_date",
    "is_local_datetime", "path_value", "price_label", "segment_count", "sort_key",
]
