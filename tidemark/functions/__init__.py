"""Column expressions shared by the operators: payload parsing, time handling and
exact money arithmetic. Each function returns a Column built from Spark's own
functions, so it stays inside whole-stage code generation."""

from tidemark.functions.numeric import exact_mean, exact_sum, percent_change, ratio_pct
from tidemark.functions.payload import is_json_object, parse_payload, payload_field_names
from tidemark.functions.timecols import parse_event_time, utc_date, wire_time

__all__ = [
    "exact_mean",
    "exact_sum",
    "is_json_object",
    "parse_event_time",
    "parse_payload",
    "payload_field_names",
    "percent_change",
    "ratio_pct",
    "utc_date",
    "wire_time",
]
