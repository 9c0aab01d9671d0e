"""Exactly-once incremental maintenance for micro-batch streams.

Late rows must still count, so results cannot be finalised by a watermark.
Instead each micro-batch (``foreachBatch``) writes its rows into a folder named
after the batch id, which a replay after a failure overwrites, so nothing is
stored twice.  Once the stream is drained, the new batches are merged with the
result of the last run (``merge_batches``).

The streaming checkpoint records which batches are committed, so a stopped
query restarted on the same checkpoint resumes where it left off.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstar.schemas import SOURCE_SCHEMAS
from reelstar.session import FileSystem


def stream_source(spark: SparkSession, folder: str, table: str, glob: str | None = None) -> DataFrame:
    """Read a source table in ``folder`` as a stream, with its declared schema.

    A table is one file or a folder of part files.  ``glob`` names the files
    of a table that arrives in ``folder`` itself, one micro-batch each.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if glob:
        return reader.option("pathGlobFilter", glob).option("maxFilesPerTrigger", 1).parquet(folder)
    path = f"{folder}/{table}.parquet"
    if FileSystem(spark, path).is_dir(path):
        return reader.parquet(path)
    # A stream can't start from a single file, so its folder is read by name.
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def merge_batches(
    spark: SparkSession, changes: str, versions: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Merge the stored batches that the newest version lacks into a new one, and read the newest; None before any.

    ``merge`` brings the rows of batches and of the last version together.  A
    version is named after the last batch it holds and counts once it is
    complete, so a merge that was stopped is simply done again.  Batches and
    versions that were merged before are not read again.
    """
    fs = FileSystem(spark, versions)
    complete = [v for v in fs.list_dirs(versions) if fs.exists(f"{versions}/{v}/_SUCCESS")]
    newest = complete[-1] if complete else None
    new = [b for b in fs.list_dirs(changes) if newest is None or b > newest.split("-")[0]]
    if new:
        parts = [f"{changes}/{b}" for b in new] + ([f"{versions}/{newest}"] if newest else [])
        newest = f"{new[-1]}-{uuid.uuid4().hex[:8]}"
        merge(spark.read.parquet(*parts)).write.parquet(f"{versions}/{newest}")
    return spark.read.parquet(f"{versions}/{newest}") if newest else None


def run_available(query_writer, checkpoint: str):
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
