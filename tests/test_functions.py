import math
import random

import pytest
from pyspark.sql import functions as F

from gridwatch.functions import (decimal_text_value, json_number, parse_day_first
                                 )


def _one(spark, expr, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_day_first_parsing(spark):
    got = _one(spark, parse_day_first, ["29/10/19-13:30:10", "01/01/99-00:00:00", "31/02/19-00:00:00",
                                        "1/3/24-00:00:00", "1602000000", "2024-03-01T10:00:00Z", "", None,
                                        "29/02/24-01:02:03", "24/01/19-24:00:00"], "string")
    assert str(got[0]) == "2019-10-29 13:30:10"
    assert got[1].year == 2099
    assert got[2:8] == [None] * 6
    assert str(got[8]) == "2024-02-29 01:02:03"
    assert got[9] is None


def test_json_number(spark):
    got = _one(spark, json_number, ["1.0", "12.5", "-287.33", "2.0002875474E9", "7", "NaN", "-Infinity",
                                    "Infinity", "on", "", "true", '{"x":1}', None], "string")
    assert got[:5] == [1.0, 12.5, -287.33, 2.0002875474e9, 7.0]
    assert math.isnan(got[5]) and got[6] == -math.inf and got[7] == math.inf
    assert got[8:] == [None] * 5


def test_decimal_text_value_uses_sentinel(spark):
    got = _one(spark, lambda c: decimal_text_value(c), ["612.5", " 1e3 ", "-4", "NaN", "Infinity", "true", "",
                                                         "12.0.1", None], "string")
    assert got[:3] == [612.5, 1000.0, -4.0]
    assert math.isnan(got[3]) and got[4] == math.inf
    assert got[5:] == [-9999.0] * 4


def java_double_text(x: float) -> str:
    """Shortest round-trip text of ``x`` in the JVM's layout (reference for tests)."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    mantissa, _, exp = f"{abs(x):.17e}".partition("e")
    digits, exponent = None, None
    for n in range(1, 18):
        candidate = f"{abs(x):.{n - 1}e}"
        if float(candidate) == abs(x):
            m, _, e = candidate.partition("e")
            digits, exponent = m.replace(".", "").rstrip("0") or "0", int(e)
            break
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if exponent >= 0:
            whole = digits[:exponent + 1].ljust(exponent + 1, "0")
            frac = digits[exponent + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-exponent - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"
