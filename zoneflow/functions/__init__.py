"""Column expressions: distance, time, number parsing and text formatting."""

from zoneflow.functions.geo import haversine_m
from zoneflow.functions.numbers import decimal_or_null
from zoneflow.functions.text import summary_line, two_decimals
from zoneflow.functions.timefns import bound_millis, bound_text, event_time, parse_bound

__all__ = [
    "haversine_m", "decimal_or_null", "summary_line", "two_decimals",
    "bound_millis", "bound_text", "event_time", "parse_bound",
]
