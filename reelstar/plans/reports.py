"""The eight management reports, read from the stored warehouse only.

Each report picks its own grain of the rental fact (``select_grain``), so
other loaded grains never leak in, then resolves the keys to labels with
inner joins against the dimensions.  Rows are never merged: namesakes give
rows that look alike, as in the source reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.labels import coalesce_zero
from reelstar.operators.store import WarehouseStore
from reelstar.schemas import DIMENSIONS

# The NULL pattern the source monthly report filtered on: it also matches
# actor-category rows that have revenue.
NULL_PATTERNS = {
    "fact_month": ["quantidade_emprestimos", "valor_total", "id_tempo"],
}


def select_grain(store: WarehouseStore, grain: str, select_by: str = "grain") -> DataFrame:
    """Rows of one grain; ``select_by='null_pattern'`` reproduces the source
    system's filter on which columns are set, which can match other grains."""
    if select_by == "grain":
        return store.read_fact([grain])
    if select_by == "null_pattern":
        fact = store.read_fact()
        cond = F.lit(True)
        for c in NULL_PATTERNS[grain]:
            cond = cond & F.col(c).isNotNull()
        return fact.where(cond)
    raise ValueError(select_by)


def _dim(store: WarehouseStore, name: str, key: str, label: str, as_name: str) -> DataFrame:
    d = store.read(name, DIMENSIONS[name][0])
    return d.select(F.col("id").alias(key), F.col(label).alias(as_name))


def _months(store: WarehouseStore) -> DataFrame:
    t = store.read("tempo", DIMENSIONS["tempo"][0])
    return F.broadcast(t.select(F.col("id").alias("id_tempo"), "mes", "ano"))


def film_category_month_report(store: WarehouseStore) -> DataFrame:
    f = select_grain(store, "fact_film_category_month")
    j = (
        f.join(_dim(store, "filme", "id_filme", "nome", "filme"), "id_filme")
        .join(_dim(store, "categoria", "id_categoria", "nome", "categoria"), "id_categoria")
        .join(_months(store), "id_tempo")
    )
    return j.select("filme", "categoria", F.col("quantidade_emprestimos").alias("qty"), "mes", "ano").orderBy(
        "filme", "categoria", "mes", "ano"
    )


def monthly_totals_report(store: WarehouseStore, select_by: str = "grain") -> DataFrame:
    f = select_grain(store, "fact_month", select_by)
    j = f.join(_months(store), "id_tempo")
    return j.select(
        "mes", "ano", F.col("quantidade_emprestimos").alias("qty"), F.col("valor_total").cast("decimal(18,2)")
    ).orderBy("ano", "mes")


def actor_category_month_report(store: WarehouseStore) -> DataFrame:
    f = select_grain(store, "fact_actor_category_month")
    j = (
        f.join(_dim(store, "ator", "id_ator", "nome", "ator"), "id_ator")
        .join(_dim(store, "categoria", "id_categoria", "nome", "categoria"), "id_categoria")
        .join(_months(store), "id_tempo")
    )
    return j.select(
        "ator", "categoria", "ano", "mes",
        F.col("quantidade_emprestimos").alias("qty"),
        coalesce_zero("valor_total").alias("valor"),
    ).orderBy("ator", "ano", "mes", F.desc("valor"))


def film_month_report(store: WarehouseStore) -> DataFrame:
    f = select_grain(store, "fact_film_month")
    j = f.join(_dim(store, "filme", "id_filme", "nome", "filme"), "id_filme").join(_months(store), "id_tempo")
    return j.select("filme", F.col("quantidade_emprestimos").alias("qty"), "mes", "ano").orderBy("filme", "mes", "ano")


def film_category_location_report(store: WarehouseStore) -> DataFrame:
    """Location labels come from the location id stored in the fact, which is
    the serving clerk's staff id, so each row shows the city sharing that number."""
    f = select_grain(store, "fact_film_category_location")
    j = (
        f.join(_dim(store, "filme", "id_filme", "nome", "filme"), "id_filme")
        .join(_dim(store, "categoria", "id_categoria", "nome", "categoria"), "id_categoria")
        .join(_dim(store, "localizacao", "id_localizacao", "cidade", "cidade"), "id_localizacao")
    )
    return j.select(F.col("quantidade_emprestimos").alias("qty"), "filme", "categoria", "cidade").orderBy(
        "filme", "cidade"
    )


def customer_location_month_report(store: WarehouseStore) -> DataFrame:
    f = select_grain(store, "fact_customer_location_month")
    j = (
        f.join(_dim(store, "cliente", "id_cliente", "nome", "cliente"), "id_cliente")
        .join(_dim(store, "localizacao", "id_localizacao", "cidade", "cidade"), "id_localizacao")
        .join(_months(store), "id_tempo")
    )
    return j.select("cliente", "ano", "mes", F.col("quantidade_emprestimos").alias("qty"), "cidade").orderBy(
        "cliente", "ano", "mes"
    )


def staff_productivity_report(store: WarehouseStore) -> DataFrame:
    f = select_grain(store, "fact_staff")
    j = f.join(_dim(store, "funcionario", "id_funcionario", "nome", "funcionario"), "id_funcionario")
    return j.select("funcionario", F.col("quantidade_emprestimos").alias("qty"), F.col("valor_total"))


def profit_loss_report(store: WarehouseStore) -> DataFrame:
    """Paid rentals and a net paid value (revenue less the value of unpaid
    rentals at the film's rate) next to the stored totals."""
    f = select_grain(store, "fact_paid_unpaid")
    return f.select(
        (F.col("quantidade_emprestimos") - F.col("qtd_emprestimos_nao_pagos")).alias("emprestimos_pagos"),
        (F.col("valor_total").cast("double") - F.col("valor_total_nao_pago")).alias("valor_pago"),
        F.col("quantidade_emprestimos").alias("qty"),
        "valor_total",
        "qtd_emprestimos_nao_pagos",
        "valor_total_nao_pago",
    )


REPORTS = {
    "report_film_category_month": film_category_month_report,
    "report_monthly_totals": monthly_totals_report,
    "report_actor_category_month": actor_category_month_report,
    "report_film_month": film_month_report,
    "report_film_category_location": film_category_location_report,
    "report_customer_location_month": customer_location_month_report,
    "report_staff_productivity": staff_productivity_report,
    "report_profit_loss": profit_loss_report,
}

# The dimensions and grain each report reads.
REPORT_NEEDS = {
    "report_film_category_month": "fact_film_category_month",
    "report_monthly_totals": "fact_month",
    "report_actor_category_month": "fact_actor_category_month",
    "report_film_month": "fact_film_month",
    "report_film_category_location": "fact_film_category_location",
    "report_customer_location_month": "fact_customer_location_month",
    "report_staff_productivity": "fact_staff",
    "report_profit_loss": "fact_paid_unpaid",
}
