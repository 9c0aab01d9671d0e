"""Warehouse refresh and the load / report jobs built on it.

``refresh`` runs the whole load in dependency order: the cleaned rental views
(written once and reused by every grain), the calendar, the six dimensions
(location before customer and staff) and the eight fact grains.  Each step
publishes atomically and is idempotent (upserts, insert-if-absent months,
grains in replace mode), and a per-run marker records finished steps, so a
stopped refresh restarted with the same ``run_id`` skips what is done and
ends with the same tables as an uninterrupted run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from reelstar.operators.store import WarehouseStore
from reelstar.plans import dimensions as D
from reelstar.plans.facts import RentalBase, grain_rows
from reelstar.plans.reports import REPORT_NEEDS, REPORTS
from reelstar.schemas import DIMENSIONS, FACT_KEY_DIMENSION, GRAINS
from reelstar.session import new_work_dir
from reelstar.sources.clean import current_rentals, with_payments
from reelstar.sources.tables import Sources

DIMENSION_LOADS = {
    "dim_time": "tempo",
    "dim_category": "categoria",
    "dim_actor": "ator",
    "dim_film": "filme",
    "dim_location": "localizacao",
    "dim_customer": "cliente",
    "dim_staff": "funcionario",
}
# Dimensions each grain's keys refer to.
GRAIN_DIMENSIONS = {g: sorted({FACT_KEY_DIMENSION[k] for k in keys}) for g, keys in GRAINS.items()}


def dimension_rows(src, name: str) -> DataFrame:
    if name == "categoria":
        return D.category_rows(src.category)
    if name == "ator":
        return D.actor_rows(src.actor)
    if name == "filme":
        return D.film_rows(src.film)
    if name == "localizacao":
        return D.location_rows(src.city)
    if name == "cliente":
        return D.customer_rows(src.renter, src.address, src.city)
    if name == "funcionario":
        return D.staff_rows(src.staff, src.address, src.city)
    raise KeyError(name)


# Dimensions in load waves: each wave's loads are independent and run as
# concurrent Spark jobs; customer and staff refer to location, so they wait.
DIMENSION_WAVES = [["tempo", "categoria", "ator", "filme", "localizacao"], ["cliente", "funcionario"]]


def run_concurrently(tasks) -> None:
    """Run small independent loads as concurrent Spark jobs; re-raise the first failure."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        for t in tasks:
            t()
        return
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()


def load_dimensions(
    store: WarehouseStore, src, names, calendar: str = "complete", rental: DataFrame | None = None, needed: bool = True
) -> None:
    """Load the named dimensions (with ``needed``, location first when a person dimension needs it)."""
    names = set(names)
    if needed and names & {"cliente", "funcionario"}:
        names.add("localizacao")

    def task(name):
        if name == "tempo":
            return lambda: D.load_calendar(store, rental if rental is not None else src.rental, calendar)
        return lambda: D.load_dimension(store, name, dimension_rows(src, name))

    for wave in DIMENSION_WAVES:
        run_concurrently(task(n) for n in wave if n in names)


class Warehouse:
    """A warehouse under ``root`` loaded from the extracts in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, materialize: bool = True):
        self.spark = spark
        self.materialize = materialize
        self.src = Sources(spark, source_dir)
        self.store = WarehouseStore(spark, root)
        self._base: RentalBase | None = None

    def read_from(self, src) -> None:
        """Take source tables from ``src`` from now on; rentals are cleaned anew."""
        self.src, self._base = src, None

    def base(self, run_id: str | None = None) -> RentalBase:
        """Cleaned rentals, measures and sums per film and month, each written once by this object and reused.

        Only a restart of the run that wrote them takes them over; any other
        run cleans the extracts as they are now.
        """
        if self._base is None and not self.materialize:
            self._base = RentalBase(self.src)
        if self._base is None:
            done = run_id and self._marker(run_id, "clean_rentals")
            if not (done and self.store.fs.exists(done)):
                self.store.publish("clean_rental", current_rentals(self.src.rental), key=["rental_id"])
                rentals = self.store.read("clean_rental")
                self.store.publish("clean_rental_measures", with_payments(rentals, self.src.payment))
                measured = RentalBase(self.src, rentals, self.store.read("clean_rental_measures"))
                self.store.publish("rentals_per_film_month", measured.film_months(paid=True))
                if done:
                    self.store.fs.mkdirs(done)
            self._base = RentalBase(
                self.src, self.store.read("clean_rental"), self.store.read("clean_rental_measures"),
                self.store.read("rentals_per_film_month"),
            )
        return self._base

    def load_dimensions(self, names, calendar: str = "complete") -> None:
        load_dimensions(self.store, self.src, names, calendar)

    def load_grain(self, grain: str, mode: str = "replace") -> None:
        calendar = self.store.read("tempo", DIMENSIONS["tempo"][0])
        self.store.publish_grain(grain, grain_rows(grain, self.base(), calendar), mode)

    def grain(self, grain: str) -> DataFrame:
        cols = ["id_tempo", "id_localizacao", "id_funcionario", "id_cliente", "id_filme", "id_categoria", "id_ator"]
        keys = [c for c in cols if c in GRAINS[grain]]
        order = {
            "fact_film_category_month": ["id_filme", "id_categoria", "id_tempo"],
            "fact_actor_category_month": ["id_ator", "id_categoria", "id_tempo"],
            "fact_film_month": ["id_filme", "id_tempo"],
            "fact_film_category_location": ["id_filme", "id_categoria", "id_localizacao"],
            "fact_customer_location_month": ["id_cliente", "id_localizacao", "id_tempo"],
        }.get(grain, keys)
        f = self.store.read_fact([grain])
        measures = {
            "fact_month": ["qty", "valor_total"],
            "fact_actor_category_month": ["qty", "valor_total"],
            "fact_staff": ["qty", "valor_total"],
            "fact_paid_unpaid": ["qty", "valor_total", "qtd_emprestimos_nao_pagos", "valor_total_nao_pago"],
        }.get(grain, ["qty"])
        f = f.withColumnRenamed("quantidade_emprestimos", "qty")
        return f.select(*order, *measures)

    # ------------------------------------------------------------ refresh
    def _marker(self, run_id: str, step: str) -> str:
        return f"{self.store.root}/_runs/{run_id}/{step}"

    def refresh(self, calendar: str = "complete", mode: str = "replace", run_id: str | None = None) -> DataFrame:
        """Run every load in order; returns (name, row_count) per published table.

        With a ``run_id``, finished steps leave a marker and are skipped when the
        same run is restarted.
        """
        steps = [(q, "dim", t) for q, t in DIMENSION_LOADS.items()] + [(g, "fact", g) for g in GRAINS]
        fs = self.store.fs
        by_target = {t: q for q, _, t in steps}

        def step(query_name, kind, target):
            def run():
                if kind == "dim":
                    load_dimensions(self.store, self.src, [target], calendar, needed=False)
                else:
                    self.load_grain(target, mode)
                if run_id:
                    fs.mkdirs(self._marker(run_id, query_name))
            return run

        def pending(targets, kind):
            return [
                step(by_target[t], kind, t) for t in targets
                if not (run_id and fs.exists(self._marker(run_id, by_target[t])))
            ]

        for wave in DIMENSION_WAVES:
            run_concurrently(pending(wave, "dim"))
        if pending(list(GRAINS), "fact"):
            self._base = None
            self.base(run_id)
        run_concurrently(pending(list(GRAINS), "fact"))
        rows = []
        for query_name, kind, target in steps:
            df = self.store.read(target) if kind == "dim" else self.store.read_fact([target])
            rows.append((query_name, int(df.count())))
        return self.spark.createDataFrame(rows, "name string, row_count bigint")

    def report(self, name: str) -> DataFrame:
        return REPORTS[name](self.store)


def warehouse_with(spark: SparkSession, sf_dir: str, grains=(), dims=(), label: str = "warehouse") -> Warehouse:
    """A fresh warehouse in the shared folder with the given dimensions and grains loaded.

    With a single grain the cleaned rental views are planned inline instead
    of being written first, since only one grain reads them.
    """
    wh = Warehouse(spark, sf_dir, new_work_dir(spark, label), materialize=len(grains) > 1)
    needed = set(dims)
    for g in grains:
        needed |= set(GRAIN_DIMENSIONS[g])
    wh.load_dimensions(needed)
    if len(grains) > 1:
        wh.base()
    run_concurrently([lambda g=g: wh.load_grain(g) for g in grains])
    return wh


def report_needs(name: str) -> tuple[str, list[str]]:
    g = REPORT_NEEDS[name]
    return g, GRAIN_DIMENSIONS[g]
