"""Unicode folding of titles, which Spark's built-ins do not provide."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_title(title: str | None) -> str | None:
    """NFC normalisation, then full Unicode case folding."""
    if title is None:
        return None
    return unicodedata.normalize("NFC", title).casefold()


@F.pandas_udf(StringType())
def _fold(titles: pd.Series) -> pd.Series:
    return titles.map(fold_title)


def fold(c: Column) -> Column:
    """Column form of :func:`fold_title`; only titles beyond ASCII reach Python."""
    plain = c.rlike(r"^\p{ASCII}*$")
    return F.when(plain, F.lower(c)).otherwise(_fold(F.when(~plain, c)))
