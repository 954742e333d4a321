"""Column expressions shared by the jobs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(column: str | Column) -> Column:
    """The column with NaN turned into NULL, so averages and casts ignore it."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(~F.isnan(col), col)


def safe_object_name(column: str | Column) -> Column:
    """Replace path separators ('/' and '\\') with '_' for use in an object name."""
    col = F.col(column) if isinstance(column, str) else column
    return F.translate(col, "/\\", "__")


@F.pandas_udf(T.StringType())
def shortest_decimal(values: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back as the same double ('.0' kept for whole numbers)."""
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))
