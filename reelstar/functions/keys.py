"""Surrogate keys for large tables without a single-task numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


PART, POSITION = "_part", "_position"


def with_positions(rows: DataFrame) -> DataFrame:
    """``rows`` with the task that writes each row and its place there, to be stored with them."""
    place = F.monotonically_increasing_id()
    return rows.withColumns({
        PART: F.shiftright(place, 33).cast("int"), POSITION: place.bitwiseAND(F.lit((1 << 33) - 1))})


def assign_surrogate_keys(stored: DataFrame, start: int, name: str = "id") -> tuple[DataFrame, int]:
    """Number the rows of ``stored`` densely from ``start + 1``.

    ``stored`` is a written table whose rows went through ``with_positions``.
    Only the row count of every written part reaches the driver; a row's id is
    its part's offset plus its stored position.  However later scans split the
    files, ids stay the same, and no global sort is involved.

    Returns the numbered DataFrame and the last id used.
    """
    offsets, running = [], start
    for row in stored.groupBy(PART).count().orderBy(PART).collect():
        offsets.append((row[PART], running))
        running += row["count"]
    if not offsets:
        return stored.withColumn(name, F.lit(None).cast("bigint")).drop(PART, POSITION), start
    base = stored.sparkSession.createDataFrame(offsets, f"{PART} int, _base long")
    numbered = stored.join(F.broadcast(base), PART).withColumn(name, F.col("_base") + F.col(POSITION) + 1)
    return numbered.drop(PART, POSITION, "_base"), running
