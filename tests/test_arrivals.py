"""Tables in parts, rows that arrive later, and scans that split differently."""

import datetime as dt
import os

import pyarrow.parquet as pq
from helpers import rows

from reelstar.functions.keys import assign_surrogate_keys, with_positions
from reelstar.plans import jobs
from reelstar.plans.warehouse import Warehouse
from reelstar.schemas import SOURCE_SCHEMAS
from reelstar.session import new_work_dir

TABLES = list(SOURCE_SCHEMAS)


def linked(src, folder, but=()):
    os.makedirs(folder)
    for t in TABLES:
        if t not in but:
            os.symlink(f"{src}/{t}.parquet", f"{folder}/{t}.parquet")
    return str(folder)


def test_next_run_sees_new_rentals_and_loads_each_dimension_once(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    folder = linked(src, tmp_path / "source", but=("rental",))
    table = pq.read_table(f"{src}/rental.parquet")
    pq.write_table(table.slice(0, table.num_rows // 2), f"{folder}/rental.parquet")
    root = new_work_dir(spark, "two-runs")
    first = Warehouse(spark, folder, root)
    first.refresh(run_id="first")
    assert first.store._versions("localizacao") == ["v000001"]
    pq.write_table(table, f"{folder}/rental.parquet")
    spark.catalog.clearCache()
    again = Warehouse(spark, folder, root)
    again.refresh(run_id="second")
    fresh = Warehouse(spark, src, new_work_dir(spark, "one-run"))
    fresh.refresh()
    for report in ("report_monthly_totals", "report_staff_productivity"):
        assert rows(again.report(report)) == rows(fresh.report(report))


def test_surrogate_keys_survive_other_scan_splits(spark):
    path = new_work_dir(spark, "numbered")
    with_positions(spark.range(0, 20_000, 1, 5).withColumnRenamed("id", "value")).write.parquet(path)
    numbered, last = assign_surrogate_keys(spark.read.parquet(path), 100)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        ids = sorted(r.id for r in numbered.select("id").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert ids == list(range(101, 20_101)) and last == 20_100


def test_payments_of_one_amount_spread_over_files_in_order(spark, data_dir):
    # So small a table would else be written as one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = jobs.cluster_payments_by_amount(spark, os.path.join(data_dir, "sf0.01"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = [pq.read_table(f.removeprefix("file:"), columns=["amount"]).column(0).to_pylist() for f in sorted(table.inputFiles())]
    assert all(part == sorted(part) for part in stored)
    amounts = [a for part in stored for a in part]
    common = max(set(amounts), key=amounts.count)
    assert sum(common in part for part in stored) > 1


def test_profit_and_loss_columns(spark, data_dir):
    df = jobs.profit_loss_by_month(spark, os.path.join(data_dir, "sf0.001"))
    assert df.columns == ["ano", "mes", "qty", "valor_total", "unpaid", "unpaid_value", "paid_rentals", "net_value"]
