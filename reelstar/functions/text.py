"""Text helpers that Spark's built-in functions do not cover exactly."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def casefold(s: pd.Series) -> pd.Series:
    """Full Unicode case folding ('Straße' and 'STRASSE' fold alike), which
    ``lower`` does not do; Arrow-batched, used only on short name columns."""
    return s.str.casefold()
