"""Column functions: value rendering and JSON serialisation."""

from issue_mart.functions.values import (
    double_text,
    first_filled_text,
    json_timestamp_text,
    timestamp_text,
    to_json_text,
    value_text,
)

__all__ = [
    "double_text",
    "first_filled_text",
    "json_timestamp_text",
    "timestamp_text",
    "to_json_text",
    "value_text",
]
