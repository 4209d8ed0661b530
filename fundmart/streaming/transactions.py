"""The transaction stream: clean upserts, daily fund flows, monthly SIP totals.

Every micro-batch is merged into the clean table by ``transaction_id``
(``fundmart.plans.merge``), rejected rows go to the quarantine, and the two
aggregates are kept current by adding the rows that the table gained and
taking off those that they replaced, so stored rows that stay are neither
joined nor shuffled. A row counts as on time when it arrived
before 00:00 UTC a given number of days after its trade date (daily flows)
or before 00:00 UTC on the 8th of the month after its trade month (SIP
totals); late rows go to a side table. Days and months close when the
arrival clock (the latest ``received_at`` seen) passes their deadline. Each
is then appended once to a log of closed groups, with the batch that closed
it. Only a correction, a row that takes the place of one already counted, can
still change a closed group; the log then gets a further row for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart import parts, storage
from fundmart.functions import exact, utc_date
from fundmart.plans import merge
from fundmart.schemas import AMOUNT_SCALE, PURCHASE_TYPES, REDEMPTION_TYPE
from fundmart.streaming.source import feed_stream, run_to_end

FLOW_DAYS_ON_TIME = 4


def _flow_on_time(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "on_time", utc_date("received_at") < F.date_add("transaction_date", FLOW_DAYS_ON_TIME))


def _sip_on_time(df: DataFrame) -> DataFrame:
    deadline = F.date_add(F.trunc(F.add_months("transaction_date", 1), "month"), 7)
    return df.withColumn("on_time", utc_date("received_at") < deadline)


#: Each aggregate's keys and the day from whose start its groups are closed.
CLOSING = {
    "daily_flows": (["amfi_code", "transaction_date"], f"date_add(transaction_date, {FLOW_DAYS_ON_TIME})"),
    "sip_monthly": (["year", "month"], "date_add(add_months(make_date(year, month, 1), 1), 7)"),
}


def _counted(name: str, count: Column) -> Column:
    """``count`` of a row that the table has, and less than nothing for one that it lost (``current`` is false)."""
    return F.when(F.col("current"), count).otherwise(-count).alias(name)


def daily_flows(clean: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """On-time inflow, outflow, net flow and count per fund and trade date.

    With ``before``, the flows so far, ``clean`` has only the rows that came or went since (``current``)."""
    keys, sums = ["amfi_code", "transaction_date"], ["inflow", "outflow"]
    money = exact("amount", AMOUNT_SCALE)
    rows = _flow_on_time(clean if "current" in clean.columns else clean.withColumn("current", F.lit(True))).where("on_time").select(
        *keys, *(_counted(name, F.when(F.col("transaction_type").isin(*types), money).otherwise(0))
                 for name, types in zip(sums, (PURCHASE_TYPES, [REDEMPTION_TYPE]))), _counted("num_txns", F.lit(1).cast("long")))
    if before is not None:
        rows = before.select(*keys, *(exact(name, AMOUNT_SCALE).alias(name) for name in sums), "num_txns").unionByName(rows)
    agg = rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in [*sums, "num_txns"])).where("num_txns > 0")
    return agg.select(*keys, *(F.col(name).cast("double").alias(name) for name in sums),
                      (F.col("inflow") - F.col("outflow")).cast("double").alias("net_flow"), "num_txns")


def sip_monthly(clean: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """On-time SIP total and count, and late count, per trade month; ``before`` as in ``daily_flows``."""
    sip = _sip_on_time((clean if "current" in clean.columns else clean.withColumn("current", F.lit(True))).where("transaction_type = 'SIP'"))
    rows = sip.select(
        F.year("transaction_date").cast("int").alias("year"), F.month("transaction_date").cast("int").alias("month"),
        _counted("sip_total", F.when(F.col("on_time"), exact("amount", AMOUNT_SCALE)).otherwise(0)),
        _counted("sip_count", F.col("on_time").cast("long")), _counted("late_count", (~F.col("on_time")).cast("long")))
    if before is not None:
        rows = before.withColumn("sip_total", exact("sip_total", AMOUNT_SCALE)).unionByName(rows)
    agg = rows.groupBy("year", "month").agg(*(F.sum(name).alias(name) for name in ("sip_total", "sip_count", "late_count")))
    return agg.where("sip_count + late_count > 0").withColumn("sip_total", F.col("sip_total").cast("double"))


class TransactionStream:
    """The ``foreachBatch`` handler of the transaction stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = f"{folder}/clean"
        self.aggregates = f"{folder}/aggregates"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = self.spark
        merge.merge_batches(spark, self.table, batch.withColumn("batch", F.lit(epoch_id)))
        version, seen = storage.latest_version(spark, self.table), self._table_seen()
        if version is None or version == seen:
            return
        # The aggregates know which table they were computed from. After a stop between the
        # two commits, the repeated batch finds them behind and brings them up to date.
        self._update_aggregates(merge.changed_rows(spark, self.table, seen, version),
                                merge.current_table_with_lineage(spark, self.table), epoch_id, version)

    def _table_seen(self) -> str | None:
        """The version of the clean table that the aggregates reflect."""
        v = storage.latest_version(self.spark, self.aggregates)
        return self.spark.read.parquet(f"{v}/clock").first()["table_version"] if v else None

    def _update_aggregates(self, touched: DataFrame, clean: DataFrame, epoch_id: int,
                           version: str) -> None:
        spark = self.spark
        v = storage.latest_version(spark, self.aggregates)
        target = storage.new_version(spark, self.aggregates)
        # All tables below start from these few columns, which are looked up once.
        (touched.select("transaction_id", "amfi_code", "transaction_date", "transaction_type", "amount", "received_at", "current")
         .write.option("compression", "zstd").parquet(f"{target}/_touched"))
        touched = spark.read.parquet(f"{target}/_touched")
        flows = daily_flows(touched, spark.read.parquet(f"{v}/daily_flows") if v else None)
        sip = sip_monthly(touched, spark.read.parquet(f"{v}/sip_monthly") if v else None)
        late_rows = _flow_on_time(touched.where("current")).where(~F.col("on_time")).select(
            "transaction_id", "amfi_code", "transaction_date", "received_at", F.lit(epoch_id).cast("long").alias("batch"))
        if v:
            gone = touched.where(~F.col("current")).select("transaction_id").distinct()
            late_rows = parts.matching(spark.read.parquet(f"{v}/late_rows"), gone, "left_anti").unionByName(late_rows)
        clock = clean.agg(F.max("received_at").alias("clock")).withColumn("table_version", F.lit(version))
        flows.write.mode("overwrite").parquet(f"{target}/daily_flows")
        sip.write.mode("overwrite").parquet(f"{target}/sip_monthly")
        late_rows.write.mode("overwrite").parquet(f"{target}/late_rows")
        for name in CLOSING:
            self._closed(name, spark.read.parquet(f"{target}/{name}"), v, utc_date(clean.select(F.max("received_at")).scalar()),
                         epoch_id).write.parquet(f"{target}/closed_{name}")
        clock.write.mode("overwrite").parquet(f"{target}/clock")
        storage.commit_version(spark, target)


    def _closed(self, name: str, groups: DataFrame, before: str | None, today: Column, epoch_id: int) -> DataFrame:
        """The log of closed groups, with those that closed or were corrected since the version ``before``."""
        keys, closes = CLOSING[name]
        due = groups.where(F.expr(closes) <= today).withColumn("batch", F.lit(epoch_id).cast("long"))
        if before is None:
            return due
        log = self.spark.read.parquet(f"{before}/closed_{name}")
        values = F.struct(*[c for c in groups.columns if c not in keys])
        last = log.groupBy(*keys).agg(F.max_by(values, "batch").alias("__last"))
        changed = due.join(last, keys, "left").where(~values.eqNullSafe(F.col("__last"))).drop("__last")
        return log.unionByName(changed)


def run_transaction_stream(spark: SparkSession, source_dir: str, folder: str,
                           max_files_per_trigger: int | None = 1) -> str:
    """Process every raw transaction file in ``source_dir`` and stop.

    Returns ``folder``; read results with ``stream_results``."""
    stream = feed_stream(spark, source_dir, "investor_transactions", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(TransactionStream(spark, folder))
    run_to_end(writer, f"{folder}/_checkpoint")
    return folder


def stream_results(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The clean table, daily flows, SIP totals and late rows after the stream."""
    agg = storage.latest_version(spark, f"{folder}/aggregates")
    out = {"clean": merge.current_table(spark, f"{folder}/clean")}
    if agg is not None:
        for name in ("daily_flows", "sip_monthly", "late_rows", *(f"closed_{name}" for name in CLOSING)):
            out[name] = spark.read.parquet(f"{agg}/{name}")
    return out
