"""Stateful stream monitors of the landing feeds.

- :func:`arrivals_by_day`: files and rows per feed and arrival day, a streaming
  aggregation whose state lives in Spark's state store (exactly once across
  restarts).
- :func:`delivery_bursts`: landings grouped into bursts between quiet times, from the
  same kind of aggregation.
- :func:`matched_deliveries`: deliveries of two feeds that land close together, by a
  join of both streams whose state is bounded by time.
- :func:`observations_to_date`: distinct observations per day and up to it, from one
  mergeable summary per feed and day.
- :func:`resent_keys_by_day` and :func:`first_deliveries`: rows classified
  against everything delivered in earlier micro-batches. Their state is a
  table written per batch id, so a replayed batch overwrites its own output
  and reads only the state of earlier batches: restarts neither lose nor
  double-count rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.values import utc_date
from strata.streaming.ingest import run_available, stream_upsert


def _null_safe_on(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`"))
    return cond


def _batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's output as its own partition; a replay replaces only that partition."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _earlier_batches(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)
    return df.where(F.col("batch_id") < batch_id)


# ------------------------------------------------------------------ arrivals


def arrivals_by_day(
    spark: SparkSession, streams: Mapping[str, DataFrame], state_path: str, checkpoint: str
) -> DataFrame:
    """Files and rows per feed and UTC arrival day, maintained as a streaming aggregation.

    ``streams`` maps a feed name to its landing stream (with ``landing_file`` and
    ``landed_at``). The running counts per file are kept in the state store and
    written in full after each micro-batch; the returned frame rolls them up to
    ``(feed, day, files, rows)``.
    """
    parts = [
        s.select(F.lit(feed).alias("feed"), utc_date("landed_at").alias("day"), "landing_file")
        for feed, s in streams.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("feed", "day", "landing_file").agg(F.count(F.lit(1)).alias("rows"))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    run_available(writer, checkpoint)
    per_file = spark.read.parquet(state_path)
    return per_file.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").cast("long").alias("rows")
    )


# ------------------------------------------------------------ resent keys


def resent_keys_by_day(
    spark: SparkSession, stream: DataFrame, key: Sequence[str], state_path: str, checkpoint: str
) -> DataFrame:
    """Per UTC arrival day: rows, rows first delivering their key, and rows re-sending a key.

    A row re-sends when its key (NULL equal to NULL) occurred in an earlier file,
    files ordered by ``(landed_at, landing_file)``; repeats within the first file
    are new. Each batch is first reduced to one row per (key, file), so a hot
    key costs one row per file.
    """
    key = list(key)
    seen_path, counts_path = f"{state_path}/seen_keys", f"{state_path}/day_counts"
    seen_schema = T.StructType([stream.schema[c] for c in key])
    counts_schema = T.StructType(
        [
            T.StructField("day", T.DateType()),
            T.StructField("rows", T.LongType()),
            T.StructField("new_rows", T.LongType()),
            T.StructField("resent_rows", T.LongType()),
        ]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        per_file = (
            batch.groupBy(*key, "landed_at", "landing_file")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("_order", F.struct("landed_at", "landing_file"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            first = per_file.groupBy(*key).agg(F.min("_order").alias("_first"))
            seen = _earlier_batches(session, seen_path, seen_schema, batch_id).select(*key).withColumn("_seen", F.lit(True))
            fresh = first.alias("f").join(seen.alias("s"), _null_safe_on("f", "s", key), "left_anti")
            marked = per_file.alias("p").join(fresh.alias("f"), _null_safe_on("p", "f", key), "left").select(
                "p.*", F.col("f._first").alias("_first")
            )
            is_new = F.col("_first").isNotNull() & (F.col("_order") == F.col("_first"))
            counts = marked.groupBy(F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone())).alias("day")).agg(
                F.sum("n").cast("long").alias("rows"),
                F.sum(F.when(is_new, F.col("n")).otherwise(0)).cast("long").alias("new_rows"),
                F.sum(F.when(is_new, 0).otherwise(F.col("n"))).cast("long").alias("resent_rows"),
            )
            _batch_partition(counts, counts_path, batch_id)
            _batch_partition(fresh.select(*[F.col(f"`{c}`") for c in key]), seen_path, batch_id)
        finally:
            per_file.unpersist()

    stream_upsert(stream, checkpoint, handle)
    counts = _earlier_batches(spark, counts_path, counts_schema, 2**62)
    return counts.groupBy("day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("new_rows").cast("long").alias("new_rows"),
        F.sum("resent_rows").cast("long").alias("resent_rows"),
    )


# --------------------------------------------------------- first delivery


def first_deliveries(
    spark: SparkSession,
    stream: DataFrame,
    line_columns: Sequence[str],
    output_path: str,
    checkpoint: str,
    stamp: Column | None = None,
) -> DataFrame:
    """Append-only load that keeps the first delivery of every distinct line.

    Two rows are the same line when all ``line_columns`` are equal (NULL equal to
    NULL). A line keeps the ``landing_file`` and ``landed_at`` of its earliest
    delivery, smallest ``(landed_at, landing_file)``. Lines already delivered by
    earlier batches are not written again. Returns the output table.
    """
    cols = list(line_columns)
    out_schema = T.StructType(
        [stream.schema[c] for c in cols]
        + [stream.schema["landing_file"], stream.schema["landed_at"]]
        + ([T.StructField("ingestion_date", T.DateType())] if stamp is not None else [])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        firsts = batch.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
            F.min(F.struct("landed_at", "landing_file")).alias("_first")
        )
        earlier = _earlier_batches(session, output_path, out_schema, batch_id).select(*[F.col(f"`{c}`") for c in cols])
        fresh = firsts.alias("f").join(earlier.alias("e"), _null_safe_on("f", "e", cols), "left_anti")
        out = fresh.select(
            *[F.col(f"`{c}`") for c in cols],
            F.col("_first.landing_file").alias("landing_file"),
            F.col("_first.landed_at").alias("landed_at"),
        )
        if stamp is not None:
            out = out.withColumn("ingestion_date", stamp)
        _batch_partition(out, output_path, batch_id)

    stream_upsert(stream, checkpoint, handle)
    return _earlier_batches(spark, output_path, out_schema, 2**62).drop("batch_id")


# ------------------------------------------------------------------ bursts


def delivery_bursts(
    spark: SparkSession, streams: Mapping[str, DataFrame], state_path: str, checkpoint: str, quiet_hours: float = 12
) -> DataFrame:
    """Landings of each feed in bursts that are at least ``quiet_hours`` apart: first, last, files and rows.

    The stream keeps one count per landed file, so a row that is read late still
    counts, whatever burst it extends or joins with the next; the bursts are formed
    from these counts.
    """
    parts = [s.select(F.lit(feed).alias("feed"), "landing_file", "landed_at") for feed, s in streams.items()]
    counts = reduce(DataFrame.unionByName, parts).groupBy("feed", "landing_file", "landed_at").agg(F.count(F.lit(1)).alias("rows"))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state_path)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write_snapshot), checkpoint)
    in_order = Window.partitionBy("feed").orderBy("landed_at")
    quiet = F.unix_micros("landed_at") - F.lag(F.unix_micros("landed_at")).over(in_order) >= int(quiet_hours * 3_600_000_000)
    files = spark.read.parquet(state_path).withColumn("starts", F.coalesce(quiet, F.lit(False)).cast("int"))
    files = files.withColumn("burst", F.sum("starts").over(in_order))
    return files.groupBy("feed", "burst").agg(
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
        F.countDistinct("landing_file").alias("files"), F.sum("rows").cast("long").alias("rows"),
    ).drop("burst")


# ----------------------------------------------------------------- matches


def matched_deliveries(
    spark: SparkSession, left: DataFrame, right: DataFrame, names: tuple[str, str], path: str, checkpoint: str, hours: int = 72
) -> DataFrame:
    """Pairs of deliveries of two feeds for the same country that landed at most ``hours`` apart.

    Both streams hold ``Country``, ``landing_file`` and ``landed_at``; ``names`` are
    put before the last two. Every line of a delivery may be in the stream: it counts
    once. A delivery waits in the state store, also across restarts, until nothing
    that could match it can still come, and is then forgotten. Rows that arrive over
    ``hours`` after newer ones, in the time they landed, are too late to be seen.
    Rows without country match nothing.
    """

    def deliveries(stream: DataFrame, name: str) -> DataFrame:
        rows = stream.where("Country is not null").select(
            F.col("Country").alias(f"{name}_country"), F.col("landing_file").alias(f"{name}_file"), F.col("landed_at").alias(f"{name}_landed_at")
        )
        return rows.withWatermark(f"{name}_landed_at", f"{hours} hours").dropDuplicates(rows.columns)

    a, b = names
    close = F.expr(f"{a}_country = {b}_country and {b}_landed_at >= {a}_landed_at - interval {int(hours)} hours "
                   f"and {b}_landed_at <= {a}_landed_at + interval {int(hours)} hours")
    pairs = deliveries(left, a).join(deliveries(right, b), close)
    pairs = pairs.select(F.col(f"{a}_country").alias("Country"), *[f"{n}_{c}" for n in names for c in ("file", "landed_at")])
    run_available(pairs.writeStream.format("parquet").outputMode("append"), checkpoint, path=path)
    return spark.read.schema(pairs.schema).parquet(path)


# ---------------------------------------------------------------- sketches

SKETCH_BITS = 14  # counts are off by about 0.7 percent


def observations_to_date(
    spark: SparkSession, streams: Mapping[str, tuple[DataFrame, Sequence[str]]], state_path: str, checkpoint: str
) -> DataFrame:
    """About how many different observations each feed delivered per UTC day, and up to and including that day.

    ``streams`` maps a feed to its stream and the columns that identify an
    observation (NULL equals NULL). Each batch adds one small summary for each of its
    days; totals come from merging the summaries, never from earlier rows.
    """
    for feed, (stream, key) in streams.items():
        parts = [part for c in key for part in (F.col(c).isNull(), F.col(c))]  # a NULL in one column is not one in another
        rows = stream.select(utc_date("landed_at").alias("day"), F.xxhash64(*parts).alias("observation"))

        def handle(batch: DataFrame, batch_id: int, feed: str = feed) -> None:
            summaries = batch.groupBy("day").agg(F.hll_sketch_agg("observation", SKETCH_BITS).alias("summary"))
            _batch_partition(summaries, f"{state_path}/{feed}", batch_id)

        stream_upsert(rows, f"{checkpoint}/{feed}", handle)
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("summary", T.BinaryType())])
    stored = [_earlier_batches(spark, f"{state_path}/{feed}", schema, 2**62).select(F.lit(feed).alias("feed"), "day", "summary") for feed in streams]
    days = reduce(DataFrame.unionByName, stored).groupBy("feed", "day").agg(F.hll_union_agg("summary").alias("summary"))
    so_far = Window.partitionBy("feed").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    to_date = F.hll_sketch_estimate(F.hll_union_agg("summary").over(so_far))
    return days.select("feed", "day", F.hll_sketch_estimate("summary").alias("day_observations"), to_date.alias("observations_to_date"))
