"""Alerts for rentals that nobody paid in time, from the rental and payment streams."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.session import FileSystem
from reelstar.streaming.state import run_available, stream_source

#: Days from checkout within which a payment counts.
WAIT_DAYS = 7
_SCHEMAS = {
    "payments": "rental_id long, payment_date timestamp_ntz, batch long",
    "open": "rental_id long, customer_id long, rental_date timestamp_ntz, due timestamp_ntz, batch long, state string",
    "withdrawn": "rental_id long, batch long",
    "progress": "latest timestamp_ntz, batch long",
}


def _time(value: datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _matched(rentals: DataFrame, payments: DataFrame, how: str) -> DataFrame:
    """The rentals that a payment settles in time (``left_semi``), or those that none does (``left_anti``)."""
    r, p = rentals.alias("r"), payments.alias("p")
    return r.join(p, (F.col("r.rental_id") == F.col("p.rental_id"))
                  & F.col("p.payment_date").between(F.col("r.rental_date"), F.col("r.due")), how)


def run_unpaid_alerts(
    spark: SparkSession, folder: str, work: str, rental_glob: str | None = None, payment_glob: str | None = None
) -> DataFrame:
    """Alert rentals with no payment within seven days of checkout.

    Only rentals still inside those seven days wait: a batch compares them with
    its own payments, and each one leaves when it is paid or becomes an alert.
    Nothing is dropped for being late.  A rental that arrives late is compared
    with the stored payments of its week, and a late payment withdraws the
    alerts that it settles.  The newest payment time seen is the clock; rentals
    due after it are not decided yet.

    Every batch writes under its own number and reads only earlier ones, so a
    replay after a failure changes nothing.
    """
    wait = timedelta(days=WAIT_DAYS)
    rentals = stream_source(spark, folder, "rental", rental_glob).select(
        F.lit("rental").alias("kind"), "rental_id", "customer_id", F.col("rental_date").alias("at"))
    payments = stream_source(spark, folder, "payment", payment_glob).select(
        F.lit("payment").alias("kind"), "rental_id", F.lit(None).cast("long").alias("customer_id"),
        F.col("payment_date").alias("at"))
    fs = FileSystem(spark, work)
    written: list[str] = []

    def stored(name: str) -> DataFrame:
        root = f"{work}/{name}"
        if not fs.list_dirs(root):
            return spark.createDataFrame([], _SCHEMAS[name])
        return spark.read.schema(_SCHEMAS[name]).option("basePath", root).parquet(root)

    def batch(df: DataFrame, number: int) -> None:
        df = df.persist()
        new_rentals = df.where("kind = 'rental'").select(
            "rental_id", "customer_id", F.col("at").alias("rental_date"),
            F.timestamp_add("DAY", F.lit(WAIT_DAYS), "at").alias("due"))
        new_payments = df.where("kind = 'payment'").select("rental_id", F.col("at").alias("payment_date"))
        # In order of time, so that a scan for a few weeks skips the other row groups.
        new_payments.where("rental_id IS NOT NULL").sortWithinPartitions("payment_date").write.mode("overwrite").parquet(
            f"{work}/payments/batch={number}")
        spans = {r.kind: r for r in df.groupBy("kind").agg(F.min("at").alias("first"), F.max("at").alias("last")).collect()}
        rented, paid = spans.get("rental"), spans.get("payment")
        before = stored("progress").where(F.col("batch") == number - 1).first()
        clock = max((t for t in (before and before.latest, paid and paid.last) if t), default=None)

        waiting = stored("open").where((F.col("batch") == number - 1) & (F.col("state") == "waiting"))
        still_open = _matched(waiting.select(new_rentals.columns), new_payments, "left_anti")
        if rented and rented.first:
            weeks = stored("payments").where(
                (F.col("batch") <= number) & F.col("payment_date").between(_time(rented.first), _time(rented.last + wait)))
            still_open = still_open.union(_matched(new_rentals.where("rental_date IS NOT NULL"), weeks, "left_anti"))
        over = F.col("due") <= _time(clock) if clock else F.lit(False)
        still_open.dropDuplicates(["rental_id"]).withColumn("state", F.when(over, "alert").otherwise("waiting")).write.mode(
            "overwrite").partitionBy("state").parquet(f"{work}/open/batch={number}")

        if paid and paid.last:
            alerts = stored("open").where(
                (F.col("batch") < number) & (F.col("state") == "alert")
                & F.col("rental_date").between(_time(paid.first - wait), _time(paid.last)))
            _matched(alerts, new_payments, "left_semi").select("rental_id").write.mode("overwrite").parquet(
                f"{work}/withdrawn/batch={number}")
        df.unpersist()
        progress = spark.createDataFrame([(clock,)], "latest timestamp_ntz")
        progress.write.mode("overwrite").parquet(f"{work}/progress/batch={number}")
        # A replay needs the waiting rentals of the batch before, and none older.
        written.append(f"{work}/open/batch={number}/state=waiting")
        if len(written) > 2:
            fs.delete_own(written.pop(0))

    run_available(rentals.unionByName(payments).writeStream.foreachBatch(batch), f"{work}/checkpoint")
    alerts = stored("open").where("state = 'alert'").dropDuplicates(["rental_id"])
    return alerts.join(stored("withdrawn"), "rental_id", "left_anti").select("rental_id", "customer_id", "rental_date", "due")
