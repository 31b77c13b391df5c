"""Structured Streaming jobs over the arriving trip feed.

Every job takes a streaming DataFrame of taxi trip rows (any source: files,
Kafka, ...), a checkpoint folder and sink folders. Progress and operator
state live in the checkpoint, so a stopped job restarts where it left off
without losing or double-counting rows. Sinks are written either by the file
sink (exactly once through its commit log) or by ``foreachBatch`` writes
keyed by the batch id or upserted by key, which a replayed batch simply
repeats.

``run_available`` drives a job over everything currently available and stops
(``availableNow`` trigger); in production the same jobs run with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pointcluster.functions.validity import invalid_reason, is_valid_pair
from pointcluster.operators.assign import assign_nearest
from pointcluster.sources.models import MODEL_SCHEMA, centers_rows
from pointcluster.sources.tables import upsert_by_key

PICKUP = ("pickup_longitude", "pickup_latitude")
WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOGS = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
#: A watermark delay so long that the rows under it never move the stream's watermark.
NEVER_LATE = "36500 days"


def trip_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Read a folder of Parquet trip files as a stream, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _valid_pickups(stream: DataFrame) -> DataFrame:
    return stream.filter(is_valid_pair(F.col(PICKUP[0]), F.col(PICKUP[1])))


# ---------------------------------------------------------------------------


def assign_counts(stream: DataFrame, model, table_path: str, checkpoint: str) -> StreamingQuery:
    """Running valid-pickup counts per nearest model centre.

    A streaming aggregation keeps the counts in the state store; after every
    batch the complete k-row result replaces the counts table (a replayed
    batch writes the same counts again).
    """
    counts = (
        assign_nearest(_valid_pickups(stream), model, list(PICKUP), distance_col=None)
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def publish(df: DataFrame, batch_id: int) -> None:
        # complete mode: every batch carries all counts, so the table is replaced whole
        df.coalesce(1).write.mode("overwrite").parquet(table_path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def windowed_counts(
    stream: DataFrame,
    model,
    sink_path: str,
    checkpoint: str,
    window: str = "15 minutes",
    allowed_delay_hours: int = 2,
) -> StreamingQuery:
    """Distinct trips per pickup window and nearest centre, accepting rows that
    arrive at most ``allowed_delay_hours`` after their window ends.

    A row counts when ``received_at <= window end + delay``; later rows are
    dropped. The window's deadline (end + delay) is the event-time column:
    rows arrive in ``received_at`` order and a counted row is never received
    after its deadline, so with a watermark of delay + window length no
    counted row is ever late, and a window's state is dropped once the stream
    has moved past its deadline. Rows whose pickup lies after their arrival
    count too, but do not move the watermark: one wrong clock must not make
    everybody else's rows late. Each batch's changed windows are upserted
    into the counts table, partitioned by day so a batch rewrites only the
    days it touches; the table always holds every window, final ones
    unchanged from then on. :func:`read_windows` tells which those are.
    """
    spark = stream.sparkSession
    hours = int(allowed_delay_hours)
    w = F.window("pickup_ts", window)
    rows = assign_nearest(_valid_pickups(stream), model, list(PICKUP), distance_col=None)
    rows = rows.withColumn("_w", w).select(
        F.col("_w.start").alias("window_start"),
        (F.col("_w.end") + F.expr(f"INTERVAL {hours} HOURS")).alias("deadline"),
        "cluster_id",
        "trip_id",
        "received_at",
        (F.col("_w.start") > F.col("received_at")).alias("_ahead"),
    )
    counted = rows.filter(F.col("received_at") <= F.col("deadline")).withColumn(
        # watermarks need an instant type; the wall-clock deadline maps to one monotonically
        "deadline", F.col("deadline").cast("timestamp")
    )
    slack = f"{hours * 60 + _minutes(window)} minutes"
    ahead = F.col("_ahead")
    timely = counted.filter(~ahead).withWatermark("deadline", slack)
    early = counted.filter(ahead).withWatermark("deadline", NEVER_LATE)
    agg = (
        timely.unionByName(early)
        .dropDuplicates(["deadline", "window_start", "cluster_id", "trip_id"])
        .groupBy("deadline", "window_start", "cluster_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.max("received_at").alias("last_received_at"))
        .select("window_start", "cluster_id", "trips", F.col("deadline").cast("timestamp_ntz").alias("deadline"), "last_received_at")
    )
    keys = ["window_start", "cluster_id"]

    def upsert(df: DataFrame, batch_id: int) -> None:
        # The upsert reads its rows several times; the stream's own work is done once.
        rows = df.withColumn("day", F.to_date("window_start")).persist()
        try:
            upsert_by_key(spark, sink_path, rows, keys, partition_col="day")
        finally:
            rows.unpersist()

    # The further of the two watermarks holds, which is always that of the timely rows.
    policy = spark.conf.get(WATERMARK_POLICY)
    spark.conf.set(WATERMARK_POLICY, "max")
    try:
        return (
            agg.writeStream.outputMode("update")
            .foreachBatch(upsert)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(WATERMARK_POLICY, policy)


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """``window_start, cluster_id, trips, final`` of every window that :func:`windowed_counts` has written.

    A window is final once a row has arrived after its deadline: later rows can't count
    in it. This is worked out on reading, so no finished day is written again.
    """
    windows = spark.read.parquet(path)
    reached = windows.agg(F.max("last_received_at")).scalar()
    return windows.select("window_start", "cluster_id", "trips", (F.col("deadline") < reached).alias("final"))


def _minutes(window: str) -> int:
    num, unit = window.split()
    return int(num) * (60 if unit.startswith("hour") else 1)


FIRST_ARRIVAL_SCHEMA = "trip_id BIGINT, received_at TIMESTAMP_NTZ, fare_amount DOUBLE, total_amount DOUBLE"


def first_arrivals(stream: DataFrame, sink_path: str, checkpoint: str) -> StreamingQuery:
    """Pass each trip_id once, on its first arrival (smallest ``received_at``).

    A streaming aggregation keeps each trip's first row as state, spread by trip id;
    within a batch the earliest row of a new trip is the one passed. Later batches
    report a trip again when more of its rows arrive, but only new trips, whose rows
    all carry the time of the present batch, go to the sink. Each batch is written
    under its batch id, so a replayed batch replaces its own output. The state grows
    with the trips, so it is kept in RocksDB and not on the heap.
    """
    spark = stream.sparkSession
    rows = stream.select("trip_id", "received_at", "fare_amount", "total_amount", F.current_timestamp().alias("_batch"))
    first = rows.groupBy("trip_id").agg(
        F.min("received_at").alias("received_at"),
        *[F.min_by(name, "received_at").alias(name) for name in ("fare_amount", "total_amount")],
        F.min("_batch").alias("_since"),
        F.max("_batch").alias("_now"),
    )
    new = first.filter(F.col("_since") == F.col("_now")).drop("_since", "_now")

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(sink_path)

    # With changelogs a batch saves what it changed, not the whole state.
    settings = {STATE_STORE: ROCKSDB, CHANGELOGS: "true"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return (
            new.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def route_rows(stream: DataFrame, good_path: str, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    """Validate arriving rows: usable pickups to ``good_path``, the rest with a
    reason to ``quarantine_path``. Each batch is written under its batch id,
    so a replayed batch replaces its own output."""
    marked = stream.withColumn("reason", invalid_reason(F.col(PICKUP[0]), F.col(PICKUP[1])))

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.withColumn("batch_id", F.lit(batch_id)).persist()
        for path, cond in ((good_path, F.col("reason").isNull()), (quarantine_path, F.col("reason").isNotNull())):
            df.filter(cond).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "batch_id"
            ).parquet(path)
        df.unpersist()

    return (
        marked.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def online_centroids(
    stream: DataFrame,
    model,
    counts,
    store_path: str,
    checkpoint: str,
    model_name: str = "pickups_online",
) -> StreamingQuery:
    """Move model centres toward each micro-batch's points (mini-batch k-means).

    Each batch assigns its valid pickups to the current centres and folds
    their per-cluster sums into the centres, weighting each centre by the
    points it has absorbed: ``c' = (c * n + sum) / (n + m)``. The model after
    batch ``b`` is saved as version ``b + 1``; a replayed batch recomputes the
    same version from version ``b``.
    """
    spark = stream.sparkSession
    initial = {int(c): (list(v), int(counts.get(int(c), 0))) for c, v in model}
    valid = _valid_pickups(stream).select(F.col(PICKUP[0]).alias("x"), F.col(PICKUP[1]).alias("y"))

    def state_at(version: int):
        if version == 0:
            return dict(initial)
        rows = spark.read.schema(MODEL_SCHEMA).parquet(store_path).filter(F.col("version") == version).collect()
        return {r["cluster_id"]: ([float(v) for v in r["center"]], int(r["n"])) for r in rows}

    def update(df: DataFrame, batch_id: int) -> None:
        cur = state_at(batch_id)
        mdl = sorted((c, v[0]) for c, v in cur.items())
        sums = (
            assign_nearest(df, mdl, ["x", "y"], distance_col=None)
            .groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("m"), F.sum("x").alias("sx"), F.sum("y").alias("sy"))
            .collect()
        )
        new = dict(cur)
        for r in sums:
            c, n = cur[r["cluster_id"]]
            m = int(r["m"])
            new[r["cluster_id"]] = ([(c[0] * n + r["sx"]) / (n + m), (c[1] * n + r["sy"]) / (n + m)], n + m)
        ids = sorted(new)
        rows = centers_rows(0, model_name, batch_id + 1, [new[i][0] for i in ids], [new[i][1] for i in ids])
        out = spark.createDataFrame(rows, MODEL_SCHEMA).withColumn("saved_at", F.localtimestamp())
        out.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "version"
        ).parquet(store_path)

    return (
        valid.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
