"""Incremental refresh of the monthly grain.

The previous load is the monthly grain computed from rows before a cutoff
(rentals by last_update, payments by payment_date).  Rows at or after the
cutoff are the increment; only the months of the rentals they touch (and
months the calendar lacks) are recomputed over the full input, and the
stored rows of every other month are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.time import ntz
from reelstar.plans import dimensions as D
from reelstar.plans.facts import RentalBase, month_totals
from reelstar.schemas import DIMENSIONS
from reelstar.sources.clean import current_rentals


class _Subset:
    """A source set whose rental and payment tables are replaced."""

    def __init__(self, src, rental: DataFrame, payment: DataFrame):
        self._src, self.rental, self.payment = src, rental, payment

    def __getattr__(self, name):
        return getattr(self._src, name)


def months_between(src, months: list[tuple[int, int]]) -> _Subset:
    """The rentals from the first to the last of these months, and their payments.

    All extracts of a rental carry the same rental_date, so the filter can
    reach the scan before the latest extract is picked.
    """
    if not months:
        return _Subset(src, src.rental.limit(0), src.payment.limit(0))
    (first_year, first_month), (year, month) = min(months), max(months)
    after = (year + month // 12, month % 12 + 1)
    rental = src.rental.where(
        (F.col("rental_date") >= ntz(f"{first_year:04d}-{first_month:02d}-01 00:00:00"))
        & (F.col("rental_date") < ntz(f"{after[0]:04d}-{after[1]:02d}-01 00:00:00"))
    )
    return _Subset(src, rental, src.payment.join(rental.select("rental_id"), "rental_id", "left_semi"))


def incremental_month_refresh(wh, cutoff: str) -> DataFrame:
    src, store = wh.src, wh.store
    c = ntz(cutoff)
    early = _Subset(src, src.rental.where(F.col("last_update") < c), src.payment.where(F.col("payment_date") < c))
    cal = D.load_calendar(store, early.rental)
    store.publish_grain("fact_month", month_totals(RentalBase(early), cal), "replace")

    # the increment and the months it touches (months of the rentals' own dates)
    new_rentals = src.rental.where(F.col("last_update") >= c).select("rental_id")
    new_payments = src.payment.where(F.col("payment_date") >= c).where(F.col("rental_id").isNotNull()).select("rental_id")
    touched_ids = new_rentals.unionByName(new_payments).distinct()
    touched = (
        current_rentals(src.rental.join(touched_ids, "rental_id", "left_semi"))
        .select(F.year("rental_date").alias("ano"), F.month("rental_date").alias("mes"))
        .where("ano IS NOT NULL").distinct()
    )
    old_cal = store.read("tempo", DIMENSIONS["tempo"][0])
    cal = D.load_calendar(store, src.rental)
    added = cal.join(old_cal.select("id"), "id", "left_anti").select("ano", "mes")
    # twelve rows a year at most
    months = [(r.ano, r.mes) for r in touched.unionByName(added).distinct().collect()]
    redo = src.spark.createDataFrame(months, "ano int, mes int")
    redo_ids = cal.join(F.broadcast(redo), ["ano", "mes"], "left_semi").select(F.col("id").alias("id_tempo"))

    # recompute only the affected months, over all their rows
    affected_rentals = RentalBase(months_between(src, months)).measures.join(F.broadcast(redo), ["ano", "mes"], "left_semi")
    recomputed = month_totals(RentalBase(src, measures=affected_rentals), cal).join(
        F.broadcast(redo_ids), "id_tempo", "left_semi"
    )
    stored = store.read_fact(["fact_month"]).select(
        "id_tempo", F.col("quantidade_emprestimos").alias("qty"), "valor_total"
    )
    kept = stored.join(F.broadcast(redo_ids), "id_tempo", "left_anti")
    store.publish_grain("fact_month", kept.unionByName(recomputed), "replace")
    return store.read_fact(["fact_month"]).select(
        "id_tempo", F.col("quantidade_emprestimos").alias("qty"), "valor_total"
    )
