"""Column expressions shared by the operators (all JVM-side built-ins)."""

from gridwatch.functions.times import (
    parse_day_first, second_floor, day_label, millis_to_timestamp, epoch_seconds_floor)
from gridwatch.functions.values import json_number, unquote_json_specials, decimal_text_value
from gridwatch.functions.payloads import last_of_each_key, parse_object

__all__ = [
    "parse_day_first", "second_floor", "day_label", "millis_to_timestamp",
    "epoch_seconds_floor", "json_number", "unquote_json_specials",
    "decimal_text_value",
    "last_of_each_key", "parse_object",
]
