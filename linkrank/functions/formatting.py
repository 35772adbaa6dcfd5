"""Number formatting for text exports.

Ranks are written the way a JVM prints a double: at least one digit after
the point, the fewest digits that read back to the same value, and the
``1.2345E7`` form for magnitudes >= 1e7 or < 1e-3.  The JVM shipped with
some Spark builds prints extra digits for a few values, so the shortest
digits are taken from Python's float repr inside an Arrow-batched UDF.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def java_double_text(x: float) -> str:
    """Text of a double as the JVM's shortest-digit Double.toString writes it."""
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    # value = 0.d1d2... * 10**point
    point = len(digits) + exp
    lead = "-" if sign else ""
    mag = abs(x)
    if 1e-3 <= mag < 1e7:
        if point <= 0:
            return f"{lead}0.{'0' * -point}{ds}"
        if point >= len(ds):
            return f"{lead}{ds}{'0' * (point - len(ds))}.0"
        return f"{lead}{ds[:point]}.{ds[point:]}"
    frac = ds[1:] or "0"
    return f"{lead}{ds[0]}.{frac}E{point - 1}"


@F.pandas_udf(StringType())
def _double_text(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else java_double_text(float(v)))


def double_text(c: Column) -> Column:
    """Column form of :func:`java_double_text`."""
    return _double_text(c)
