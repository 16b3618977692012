"""Reading numbers out of text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Non-finite numbers that producers write as bare JSON tokens.
JSON_SPECIALS = ("NaN", "Infinity", "-Infinity")
_QUOTED_SPECIALS = tuple(f'"{s}"' for s in JSON_SPECIALS)
#: A decimal number: optional sign, digits with an optional point, exponent.
_NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_PADDED_NUMBER_SHAPE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_PADDED_SPECIAL_SHAPE = r"^\s*([+-]?Infinity|[+-]?NaN)\s*$"


def unquote_json_specials(text: Column) -> Column:
    """Text of a JSON value decoded into a string field.

    Spark's JSON reader renders bare ``NaN`` and ``Infinity`` tokens with
    their quotes kept; strip them so the text reads back as the number.
    Other values are already the quoted text or a number that reads back
    as the same double.
    """
    return F.when(text.isin(*_QUOTED_SPECIALS), F.regexp_extract(text, r'^"(.*)"$', 1)).otherwise(text)


def json_number(text: Column) -> Column:
    """Double of a JSON field value, NULL when it is not a number.

    Accepts numbers (bare or as quoted plain decimals) and the non-finite
    tokens; ``"on"``, ``""``, booleans and objects give NULL.
    """
    return F.when(text.rlike(_NUMBER_SHAPE) | text.isin(*JSON_SPECIALS),
                  text.try_cast("double"))


def decimal_text_value(text: Column, default: float | None = -9999.0) -> Column:
    """Double of a free-text reading, or ``default`` when it is not numeric.

    A decimal number with optional sign, point and exponent, surrounding
    white space allowed, or ``NaN`` / ``Infinity``. Pass ``default=None``
    to get NULL for non-numeric text (the form to aggregate).
    """
    trimmed = F.trim(text, F.lit(" \t\n\r\f\u000b"))
    parsed = F.when(text.rlike(_PADDED_NUMBER_SHAPE) | text.rlike(_PADDED_SPECIAL_SHAPE),
                    F.regexp_replace(trimmed, r"^\+(?=[IN])", "").try_cast("double"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(default)))
