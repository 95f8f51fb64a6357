"""Streaming jobs over the HR event stream.

The source is a folder of Parquet files that grows as events arrive; each run picks up the
files not yet processed (tracked in the checkpoint) and stops, so a stopped job restarts
exactly where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import hours_between, stable_sum
from tablewright.functions.json import number_member, parse_object, string_member
from tablewright.streaming.common import run, write_batch

LATENESS_LIMIT_HOURS = 48


def event_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet event files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(source_dir)


def dedup_events(stream: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Each event_id once.

    By default every seen id stays in the checkpointed state store, so a redelivery is dropped
    however late it comes (state grows with the number of events; use the RocksDB state store
    provider at scale). When the producer guarantees that redeliveries arrive within
    ``redelivery_horizon`` (for example ``"14 days"``) of the first delivery's ``received_at``,
    ids are forgotten after that horizon and the state stays bounded.
    """
    if redelivery_horizon is None:
        return stream.dropDuplicates(["event_id"])
    # Watermarks need a time-zone-aware timestamp; arrival time is only compared with itself.
    return (stream.withColumn("_arrival", F.col("received_at").cast("timestamp"))
            .withWatermark("_arrival", redelivery_horizon)
            .dropDuplicatesWithinWatermark(["event_id"]).drop("_arrival"))


def run_event_dedup(spark: SparkSession, source_dir: str, schema: T.StructType, sink_dir: str,
                    checkpoint_dir: str, files_per_batch: int | None = None,
                    redelivery_horizon: str | None = None) -> None:
    """Process all events present in ``source_dir``, appending first deliveries to the
    Parquet sink ``sink_dir``. The file sink's log makes every batch land exactly once."""
    out = dedup_events(event_stream(spark, source_dir, schema, files_per_batch),
                       redelivery_horizon)
    run(lambda: out.writeStream.format("parquet").outputMode("append")
        .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True).start())


def consumer_view(events: DataFrame) -> DataFrame:
    """What the event consumer keeps of each event: event type in lower case, lateness in
    hours, and the typed payload members beside the event's own columns."""
    obj = parse_object(F.col("payload"))
    return events.select(
        "event_id", "employee_id", F.lower("event_type").alias("event_type"), "event_time",
        "received_at", "department", "score", "producer",
        hours_between(F.col("event_time"), F.col("received_at")).alias("lateness_hours"),
        obj.isNotNull().alias("payload_ok"),
        string_member(obj, "course").alias("course"),
        number_member(obj, "hours").alias("hours"),
        string_member(obj, "channel").alias("channel"))


def run_event_consumer(spark: SparkSession, source_dir: str, schema: T.StructType,
                       sink_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None) -> None:
    """The HR event consumer: read the event stream, drop redeliveries, parse payloads and
    append the consumer's view of each event to a Parquet table, exactly once."""
    fresh = dedup_events(event_stream(spark, source_dir, schema, files_per_batch))
    run(lambda: consumer_view(fresh).writeStream.format("parquet").outputMode("append")
        .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True).start())


def timely_training(events: DataFrame) -> DataFrame:
    """The training starts and completions that count.

    An event counts only when it was received at most two days after it happened. The rule is
    per event rather than a watermark, so the result never depends on arrival order or on how
    the stream was batched.
    """
    return events.where(
        F.lower("event_type").isin("training_started", "training_completed")
        & (F.col("received_at") <= F.col("event_time") + F.expr(
            f"INTERVAL {LATENESS_LIMIT_HOURS} HOURS")))


def training_day_contributions(events: DataFrame) -> DataFrame:
    """Per (day window, department): training starts, completions and completed hours of
    ``timely_training`` events without redeliveries; works on a stream or a table."""
    kind = F.lower("event_type")
    hours = number_member(parse_object(F.col("payload")), "hours")
    return (events.groupBy(F.window("event_time", "1 day").start.alias("window_start"),
                            "department")
            .agg(F.count_if(kind == "training_started").alias("n_started"),
                 F.count_if(kind == "training_completed").alias("n_completed"),
                 F.coalesce(stable_sum(F.when(kind == "training_completed", hours)),
                            F.lit(0.0)).alias("hours_completed")))


def run_training_windows(spark: SparkSession, source_dir: str, schema: T.StructType,
                         windows_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None,
                         redelivery_horizon: str | None = None) -> None:
    """Stream events into daily training windows.

    One checkpointed query: redeliveries, which are equal copies, are dropped by de-duplication
    state, which holds only the ids of events that count, and the window
    counts are a streaming aggregation whose state is one row per (day, department). Each
    micro-batch emits the complete window table, written under its batch id; a re-run batch
    rewrites its own version, so every version is exact.
    """
    events = timely_training(event_stream(spark, source_dir, schema, files_per_batch))
    fresh = dedup_events(events, redelivery_horizon)
    windows = training_day_contributions(fresh)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, windows_dir, batch_id)

    run(lambda: windows.writeStream.outputMode("complete").foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def training_windows_table(spark: SparkSession, windows_dir: str) -> DataFrame:
    """The newest complete version of the daily training windows."""
    versions = spark.read.parquet(windows_dir)
    newest = versions.agg(F.max("batch_id")).scalar()
    return versions.where(F.col("batch_id") == newest).drop("batch_id")
