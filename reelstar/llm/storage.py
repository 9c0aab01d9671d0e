"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.session import new_work_dir

#: Rows that are broadcast at most; callers' rows take under 100 bytes, so 10 MB.
BROADCAST_ROWS = 100_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as a table of this run and reads it back.

    The copy cuts the lineage, survives lost executors and gives the optimizer
    exact sizes.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded(df: DataFrame) -> DataFrame:
    """``df`` to be broadcast if it has few enough rows, else to be joined by shuffles."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
