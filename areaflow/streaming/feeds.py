"""Streaming scans of the input feeds and the jobs that maintain tables from them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from areaflow.functions import week_ending
from areaflow.operators.dimensions import decode_codes
from areaflow.plans import inputs
from areaflow.plans.incremental import merge_delivery, stored_panel
from areaflow.plans.locality import SNAPSHOT_FORMAT
from areaflow.schemas import CASE_REPORTS, COUNT_COLUMNS, LOCALITY_CASES, TRIPS
from areaflow.session import shared_dir
from areaflow.sources.text import bind_case_feed
from areaflow.streaming.tables import add_batch, newest, read_batches


def stream_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Stream table ``name`` of ``data_dir`` with a declared schema.

    Deliveries are ``name.parquet`` or ``name<suffix>.parquet``, each a file or a folder of part
    files; new deliveries are picked up on the next run.  All that has arrived since the last run
    is one micro-batch: each batch reads the dimension tables and the stored rows that it touches
    again, so a batch for every file would cost files times areas.
    """
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def stream_home(spark: SparkSession, job: str, data_dir: str, root: str | None = None) -> str:
    """Folder of one streaming job's tables and checkpoints for one source folder."""
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    base = root.rstrip("/") if root else shared_dir(spark) + "/streams"
    return f"{base}/{job}/{tag}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area of each code, broadcast: Spark may else send the streamed rows to the driver, or a frequent code's to one task."""
    return F.broadcast(decode_codes(inputs.table(spark, data_dir, "area_codes"), inputs.table(spark, data_dir, "areas"),
                                    strict=False).select("iso_code", "area_id", "region_id"))


def stream_case_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the case feed as a stream: valid rows to a table, the rest to quarantine.

    A row is valid when its code resolves to an area and its date parses as yyyy-MM-dd.
    Both outputs use the file sink, so a restart resumes from the checkpoint exactly once.
    """
    home = stream_home(spark, "case_ingest", data_dir, root)
    src = stream_table(spark, data_dir, "case_reports", CASE_REPORTS)
    rows = src.join(_decoded(spark, data_dir), "iso_code", "left").drop("region_id").withColumn(
        "date", F.try_to_date("report_date", "yyyy-MM-dd")
    )
    reason = F.when(F.col("area_id").isNull(), F.lit("unknown_code")).when(F.col("date").isNull(), F.lit("bad_date"))
    rows = rows.withColumn("reason", reason)
    valid = rows.where(F.col("reason").isNull()).select("iso_code", "area_id", "date", *COUNT_COLUMNS)
    bad = rows.where(F.col("reason").isNotNull()).select(*CASE_REPORTS.fieldNames(), "reason")
    q1 = (valid.writeStream.format("parquet").option("checkpointLocation", f"{home}/_checkpoints/valid")
          .trigger(availableNow=True).start(f"{home}/valid"))
    q2 = (bad.writeStream.format("parquet").option("checkpointLocation", f"{home}/_checkpoints/quarantine")
          .trigger(availableNow=True).start(f"{home}/quarantine"))
    _run(q1)
    _run(q2)
    return spark.read.schema(valid.schema).parquet(f"{home}/valid").select("iso_code", "area_id", "date", *COUNT_COLUMNS)


def stream_trip_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest trips as a stream into a table partitioned by day; trips naming unknown
    areas go to quarantine."""
    home = stream_home(spark, "trip_ingest", data_dir, root)
    names = inputs.table(spark, data_dir, "areas").select("area_name").distinct()
    src = stream_table(spark, data_dir, "trips", TRIPS)
    o = names.select(F.col("area_name").alias("origin_name"), F.lit(True).alias("_o"))
    d = names.select(F.col("area_name").alias("destination_name"), F.lit(True).alias("_d"))
    rows = src.join(o, "origin_name", "left").join(d, "destination_name", "left")
    known = F.col("_o").isNotNull() & F.col("_d").isNotNull()
    good = rows.where(known).select(
        F.col("trip_date").alias("date"), "origin_id", "destination_id", "origin_name", "destination_name", "flux",
        (F.col("origin_name") == F.col("destination_name")).alias("internal"),
    )
    bad = rows.where(~known).select(*TRIPS.fieldNames(), F.lit("unknown_area").alias("reason"))
    # Gathered by day, as every task would else write a small file for every day.
    q1 = (good.hint("rebalance", "date").writeStream.format("parquet").partitionBy("date")
          .option("checkpointLocation", f"{home}/_checkpoints/trips").trigger(availableNow=True).start(f"{home}/trips"))
    q2 = (bad.writeStream.format("parquet").option("checkpointLocation", f"{home}/_checkpoints/quarantine")
          .trigger(availableNow=True).start(f"{home}/quarantine"))
    _run(q1)
    _run(q2)
    out = spark.read.schema(good.schema).parquet(f"{home}/trips")
    return out.select("date", "origin_id", "destination_id", "origin_name", "destination_name", "flux", "internal")


def _resolved_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    src = stream_table(spark, data_dir, "case_reports", CASE_REPORTS)
    rows = src.join(_decoded(spark, data_dir), "iso_code", "inner")
    return rows.withColumn("date", F.to_date("report_date", "yyyy-MM-dd"))


def stream_area_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """PCR totals per area kept current from the streamed feed.

    The aggregation keeps no watermark, so a row counts however late it arrives; each
    micro-batch adds the new totals of the areas it changed.
    """
    home = stream_home(spark, "area_totals", data_dir, root)
    totals = _resolved_stream(spark, data_dir).groupBy("area_id").agg(
        F.coalesce(F.sum("cases_new_pcr"), F.lit(0)).alias("cases_total"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("report_rows"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, f"{home}/totals", batch_id)

    q = (totals.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", f"{home}/_checkpoints/totals").trigger(availableNow=True).start())
    _run(q)
    return newest(read_batches(spark, f"{home}/totals", totals.schema), ["area_id"])


def stream_weekly_region_cases(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Weekly PCR sums per region from the streamed feed; late rows update past weeks."""
    home = stream_home(spark, "weekly_region_cases", data_dir, root)
    weekly = _resolved_stream(spark, data_dir).withColumn("week_end", week_ending(F.col("date"))).groupBy(
        "region_id", "week_end"
    ).agg(F.coalesce(F.sum("cases_new_pcr"), F.lit(0)).alias("cases_pcr"), F.count(F.lit(1)).alias("report_rows"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, f"{home}/weekly", batch_id)

    q = (weekly.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", f"{home}/_checkpoints/weekly").trigger(availableNow=True).start())
    _run(q)
    return newest(read_batches(spark, f"{home}/weekly", weekly.schema), ["region_id", "week_end"])


def stream_area_incidence(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the area panel current from the streamed feed.

    Each micro-batch is summed per area and day (unknown codes fail, as in the batch panel)
    and merged into the stored panel as a delivery: the areas it touches are rebuilt from
    their stored daily counts, and no earlier case row is read again.
    """
    home = stream_home(spark, "area_incidence", data_dir, root)
    src = stream_table(spark, data_dir, "case_reports", CASE_REPORTS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_delivery(batch.sparkSession, data_dir, bind_case_feed(batch), f"{home}/panel", batch_id)

    q = (src.writeStream.foreachBatch(merge).option("checkpointLocation", f"{home}/_checkpoints/panel")
         .trigger(availableNow=True).start())
    _run(q)
    return stored_panel(spark, f"{home}/panel")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    src = stream_table(spark, data_dir, "locality_cases", LOCALITY_CASES)
    return src.withColumn("snapshot_day", F.to_date("snapshot_date", SNAPSHOT_FORMAT))


def stream_locality_weekly_new(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Weekly new cases per locality from streamed cumulative snapshots.

    Each micro-batch adds its largest cumulative count per locality and snapshot day.  The
    differences between consecutive snapshots are taken on reading: a late snapshot moves the
    one after it too.
    """
    home = stream_home(spark, "locality_weekly_new", data_dir, root)
    keys = ["locality_code", "snapshot_day"]

    def largest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max("cases").alias("cases"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_batch(largest(batch), f"{home}/snapshots", batch_id)

    rows = _snapshots(spark, data_dir)
    q = (rows.writeStream.foreachBatch(merge)
         .option("checkpointLocation", f"{home}/_checkpoints/snapshots").trigger(availableNow=True).start())
    _run(q)
    before = F.lag("cases").over(Window.partitionBy("locality_code").orderBy("snapshot_day"))
    known = largest(read_batches(spark, f"{home}/snapshots", rows.select(*keys, "cases").schema))
    return known.select(*keys, "cases", (F.col("cases") - before).alias("new_cases"))


SNAPSHOT_STATE_COLUMNS = ("locality_code", "snapshot_day", "locality_name", "active", "recovered", "cases", "deceased")


def latest_snapshots(rows: DataFrame) -> DataFrame:
    """One row per locality: the newest snapshot day, then most cases, then most deceased.

    A max over structs, combined map-side; the result does not depend on row order.
    """
    return rows.groupBy("locality_code").agg(
        F.max(F.struct("snapshot_day", "cases", "deceased", "locality_name", "active", "recovered")).alias("_w")
    ).select("locality_code", "_w.*").select(*SNAPSHOT_STATE_COLUMNS)


def locality_snapshot_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current state of every locality, kept by merging streamed snapshots into a stored table.

    Each micro-batch adds its newest snapshot of every locality.  Dates decide which row
    holds, so the result is that of applying the snapshots one date at a time, in order.
    """
    home = stream_home(spark, "locality_state", data_dir, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_batch(latest_snapshots(batch), f"{home}/state", batch_id)

    rows = _snapshots(spark, data_dir)
    q = (rows.writeStream.foreachBatch(merge)
         .option("checkpointLocation", f"{home}/_checkpoints/state").trigger(availableNow=True).start())
    _run(q)
    return latest_snapshots(read_batches(spark, f"{home}/state", rows.select(*SNAPSHOT_STATE_COLUMNS).schema))


def stream_trip_cases(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Trips between areas with the new cases at their origin that day, while both feeds keep arriving.

    Trips go to a table by day; case rows are summed per area name and day in each micro-batch.
    The two meet on reading, so neither has to wait for the other and a row counts however late
    it comes.  Case rows with an unknown code or an invalid date match nothing.
    """
    home = stream_home(spark, "trip_cases", data_dir, root)
    trips = stream_table(spark, data_dir, "trips", TRIPS).where("origin_name <> destination_name").select(
        F.col("trip_date").alias("date"), "origin_id", "destination_id", "origin_name", "flux")
    names = inputs.table(spark, data_dir, "area_codes").select("iso_code", F.col("area_name").alias("origin_name"))
    cases = stream_table(spark, data_dir, "case_reports", CASE_REPORTS).withColumn("date", F.try_to_date("report_date", "yyyy-MM-dd")).where("date IS NOT NULL")
    keys = ["origin_name", "date"]

    def count(batch: DataFrame, batch_id: int) -> None:
        per_code = batch.groupBy("iso_code", "date").agg(F.sum("cases_new_pcr").alias("origin_cases"), F.count(F.lit(1)).alias("report_rows"))
        named = per_code.join(names, "iso_code").groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("origin_cases", "report_rows")])
        add_batch(named, f"{home}/cases", batch_id)

    q1 = (trips.hint("rebalance", "date").writeStream.format("parquet").partitionBy("date")
          .option("checkpointLocation", f"{home}/_checkpoints/trips").trigger(availableNow=True).start(f"{home}/trips"))
    q2 = (cases.writeStream.foreachBatch(count).option("checkpointLocation", f"{home}/_checkpoints/cases").trigger(availableNow=True).start())
    _run(q1)
    _run(q2)
    schema = StructType([StructField("origin_name", StringType()), StructField("date", DateType()), StructField("origin_cases", LongType()), StructField("report_rows", LongType())])
    once = read_batches(spark, f"{home}/cases", schema).distinct()  # a replayed batch repeats its rows
    daily = once.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("origin_cases", "report_rows")])
    return spark.read.schema(trips.schema).parquet(f"{home}/trips").join(daily, keys).select(
        "date", "origin_id", "destination_id", "flux", "origin_cases", "report_rows")
