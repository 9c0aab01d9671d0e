"""Versioned, atomically published warehouse tables on plain Parquet.

Each published table lives in ``<root>/<name>/v000001, v000002, ...``; a load
writes a staging folder, checks the staged rows, then renames the staging
folder to the next version.  Readers take the highest version, so they never
see a half-written table, and a rejected load leaves the published table as
it was.  The rename is atomic on HDFS and local disks (one writer assumed).

The rental fact keeps each grain in its own folder ``<root>/emprestimo/<grain>``
made of numbered batches ``b000001-replace-<first id>-<last id>``.  A
``replace`` batch supersedes the grain's earlier batches and an ``append``
batch adds to them, so a report reads exactly one grain's files and a rerun in
replace mode never duplicates rows.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.functions.keys import assign_surrogate_keys, with_positions
from reelstar.operators.checks import Rule, check_load
from reelstar.schemas import FACT, FACT_KEY_DIMENSION, GRAIN_UNCHECKED_KEYS, GRAINS
from reelstar.session import FileSystem

FACT_TABLE = "emprestimo"
#: Side table of fact keys that are stored though their dimension lacks them.
MISSING_KEYS_TABLE = "emprestimo_chaves_ausentes"

# Fact id ranges are handed out one grain at a time, so grains loaded by
# concurrent jobs never overlap (one writer process per warehouse).
_ID_LOCK = threading.Lock()


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)
        self._published: list[str] = []

    # ------------------------------------------------------------ tables
    def _versions(self, name: str) -> list[str]:
        return [d for d in self.fs.list_dirs(f"{self.root}/{name}") if d.startswith("v")]

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The latest published version of a table (empty when never published)."""
        versions = self._versions(name)
        if not versions:
            if schema is None:
                raise FileNotFoundError(name)
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.root}/{name}/{versions[-1]}")

    def publish(
        self,
        name: str,
        rows: DataFrame,
        key: list[str] | None = None,
        rules: list[Rule] = (),
        references: list[tuple[str, DataFrame, str]] = (),
        sort_by: list | None = None,
    ) -> str:
        """Stage, check and atomically publish ``rows`` as the next version.

        Raises ``LoadRejected`` (and publishes nothing) if a check fails.
        ``sort_by`` keeps a stated row order in the written files.
        """
        base = f"{self.root}/{name}"
        self.fs.mkdirs(base)
        staging = f"{base}/_staging-{uuid.uuid4().hex[:12]}"
        out = rows.orderBy(*sort_by) if sort_by else rows
        out.write.parquet(staging)
        try:
            if key is not None or rules or references:
                staged = self.spark.read.parquet(staging)
                check_load(staged, key or [], list(rules), list(references), name=name)
        except Exception:
            self.fs.delete_own(staging)
            raise
        versions = self._versions(name)
        nxt = int(versions[-1][1:]) + 1 if versions else 1
        target = f"{base}/v{nxt:06d}"
        self.fs.rename(staging, target)
        self._published.append(target)
        return target

    def drop_earlier_versions(self, name: str) -> None:
        """Delete the earlier versions of a table that this object published itself."""
        for version in self._versions(name)[:-1]:
            path = f"{self.root}/{name}/{version}"
            if path in self._published:
                self.fs.delete_own(path)

    def _list_missing_keys(self, grain: str, staged: DataFrame) -> None:
        """Publish the keys that a grain stores though their dimension lacks them."""
        found = None
        for key in GRAIN_UNCHECKED_KEYS.get(grain, []):
            known = self.read(FACT_KEY_DIMENSION[key]).select(F.col("id").alias("missing_id"))
            missing = staged.select(F.col(key).alias("missing_id")).where("missing_id is not null").distinct().join(
                known, "missing_id", "left_anti").select(F.lit(grain).alias("grain"), F.lit(key).alias("key"), "missing_id")
            found = missing if found is None else found.union(missing)
        if found is not None:
            self.publish(f"{MISSING_KEYS_TABLE}/{grain}", found)

    def missing_keys(self) -> DataFrame:
        """Stored keys without a row in their dimension: ``grain``, ``key``, ``missing_id``."""
        out = self.spark.createDataFrame([], "grain string, key string, missing_id long")
        for grain in GRAIN_UNCHECKED_KEYS:
            out = out.union(self.read(f"{MISSING_KEYS_TABLE}/{grain}", out.schema))
        return out

    # ------------------------------------------------------------ fact grains
    def _batches(self, grain: str) -> list[tuple[int, str, int, int, str]]:
        out = []
        for d in self.fs.list_dirs(f"{self.root}/{FACT_TABLE}/{grain}"):
            if not d.startswith("b"):
                continue
            seq, mode, first, last = d[1:].split("-")
            out.append((int(seq), mode, int(first), int(last), d))
        return sorted(out)

    def _live_paths(self, grain: str) -> list[str]:
        batches = self._batches(grain)
        start = 0
        for i, b in enumerate(batches):
            if b[1] == "replace":
                start = i
        return [f"{self.root}/{FACT_TABLE}/{grain}/{b[4]}" for b in batches[start:]]

    def _last_fact_id(self) -> int:
        last = 0
        for grain in self.fs.list_dirs(f"{self.root}/{FACT_TABLE}"):
            for b in self._batches(grain):
                last = max(last, b[3])
        return last

    def read_fact(self, grains: list[str] | None = None) -> DataFrame:
        """Rows of the rental fact for the given grains (all when None)."""
        paths = []
        for g in grains or list(GRAINS):
            paths += self._live_paths(g)
        if not paths:
            return self.spark.createDataFrame([], FACT)
        return self.spark.read.schema(FACT).parquet(*paths)

    def publish_grain(self, grain: str, rows: DataFrame, mode: str = "replace") -> str:
        """Store one grain of the fact with surrogate ids, after checking its keys.

        ``rows`` has the grain's key columns and measures (``qty`` maps to
        ``quantidade_emprestimos``).  Every non-NULL key must exist in its
        dimension; those in ``GRAIN_UNCHECKED_KEYS`` are stored all the same
        and listed by ``missing_keys``.  ``mode='replace'`` swaps the grain;
        ``'append'`` adds a batch, as the source system's loads did.
        """
        if mode not in ("replace", "append"):
            raise ValueError(mode)
        if "qty" in rows.columns:
            rows = rows.withColumnRenamed("qty", "quantidade_emprestimos")
        full = rows.withColumn("grain", F.lit(grain))
        for f in FACT.fields:
            if f.name not in full.columns:
                full = full.withColumn(f.name, F.lit(None).cast(f.dataType))
        full = full.select(*[F.col(f.name).cast(f.dataType) for f in FACT.fields if f.name != "id"])
        base = f"{self.root}/{FACT_TABLE}/{grain}"
        self.fs.mkdirs(base)
        staging = f"{base}/_staging-{uuid.uuid4().hex[:12]}"
        numbered_dir = f"{base}/_numbered-{uuid.uuid4().hex[:12]}"
        with_positions(full).write.parquet(staging)
        try:
            staged = self.spark.read.parquet(staging)
            refs = [
                (k, self.read(FACT_KEY_DIMENSION[k], None), "id")
                for k in GRAINS[grain]
                if k not in GRAIN_UNCHECKED_KEYS.get(grain, [])
            ]
            check_load(staged, [], [], refs, name=grain)
            with _ID_LOCK:
                first = self._last_fact_id()
                numbered, last = assign_surrogate_keys(staged, first)
                numbered.select(*[f.name for f in FACT.fields]).write.parquet(numbered_dir)
                seq = (self._batches(grain)[-1][0] + 1) if self._batches(grain) else 1
                target = f"{base}/b{seq:06d}-{mode}-{first + 1}-{max(last, first)}"
                self.fs.rename(numbered_dir, target)
            self._list_missing_keys(grain, self.spark.read.schema(FACT).parquet(*self._live_paths(grain)))
        except Exception:
            self.fs.delete_own(staging)
            if self.fs.exists(numbered_dir):
                self.fs.delete_own(numbered_dir)
            raise
        self.fs.delete_own(staging)
        return target
