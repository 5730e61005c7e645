"""Column expressions shared by every job (all built-in Spark functions)."""

from fareway.functions.calendar import (
    file_month,
    hour_start,
    month_file_name,
    month_start,
    outside_file_month,
    to_day,
)
from fareway.functions.money import exact_sum, exact_value, format_mib, safe_ratio
from fareway.functions.typing import (
    NULL_TOKENS,
    all_valid,
    invalid_columns,
    name_bound_valid,
    name_bound_value,
    null_if_token,
    parse_timestamp,
    strict_valid,
    type_by_name,
    type_strict,
)

__all__ = [
    "NULL_TOKENS", "all_valid",
    "exact_sum", "exact_value", "file_month", "format_mib", "hour_start", "invalid_columns",
    "month_file_name", "month_start", "name_bound_valid", "name_bound_value", "null_if_token", "outside_file_month",
    "parse_timestamp", "safe_ratio", "strict_valid", "to_day",
    "type_by_name", "type_strict",
]
