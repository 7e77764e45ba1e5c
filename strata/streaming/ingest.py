"""Run-to-completion streaming loads.

Every load processes what arrived since its checkpoint and then stops
(``availableNow``), which obeys per-batch caps and survives restarts: a batch is
either committed in the checkpoint or replayed in full. ``awaitTermination``
raises when the query fails, so a failed stage fails its caller.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from strata.tables import TableSpec, publish_staged, stage_upsert

BatchHandler = Callable[[DataFrame, int], None]


def run_available(writer: DataStreamWriter, checkpoint: str, query_name: str | None = None, path: str | None = None) -> dict:
    """Start the writer on everything available, wait for it to finish, and return a summary.

    The summary holds the number of micro-batches and of input rows processed.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    query = w.start(path) if path else w.start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    progress = [p for p in query.recentProgress if p]
    batches = [p for p in progress if (p.get("numInputRows") or 0) > 0]
    return {"batches": len(batches), "rows": sum(p.get("numInputRows") or 0 for p in progress)}


def append_to_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    query_name: str | None = None,
) -> dict:
    """Append a stream to a Parquet table, optionally partitioned, through the file sink.

    The sink's commit log makes the append exactly-once: readers of the table see
    only committed files, and a replayed batch overwrites its own output.
    """
    writer = stream.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer, checkpoint, query_name, path)


def _marker(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={int(batch_id)}"


def _applied(spark, folder: str, batch_id: int) -> bool:
    """Whether the batch's marker exists: one path probe, however many batches ran before."""
    try:
        spark.read.parquet(_marker(folder, batch_id))
    except AnalysisException:
        return False
    return True


def last_applied(spark: SparkSession, checkpoint: str) -> int:
    """Id of the last micro-batch that ``stream_upsert`` finished with this checkpoint; -1 before the first."""
    folder = f"{checkpoint.rstrip('/')}/applied_batches"
    try:
        done = spark.read.schema("applied long").option("recursiveFileLookup", True).parquet(folder)
    except AnalysisException:
        return -1
    return done.agg({"applied": "max"}).first()[0]


def stream_upsert(stream: DataFrame, checkpoint: str, handler: BatchHandler, query_name: str | None = None) -> dict:
    """Hand each micro-batch, as a static frame with its batch id, to ``handler``.

    Use the batch frame's own ``sparkSession`` inside the handler. Empty batches
    are skipped. After the handler succeeds, the batch id is recorded beside
    the checkpoint; a batch that the stream replays after a failure (when the
    handler had finished but the checkpoint had not committed) is skipped, so
    it is not merged twice.
    """
    applied = f"{checkpoint.rstrip('/')}/applied_batches"

    def _each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch.isEmpty() or _applied(session, applied, batch_id):
            return
        handler(batch, batch_id)
        session.createDataFrame([(int(batch_id),)], "applied long").write.mode("overwrite").parquet(_marker(applied, batch_id))

    writer = stream.writeStream.foreachBatch(_each)
    return run_available(writer, checkpoint, query_name)


def fan_out(batch: DataFrame, batch_id: int, sinks: Sequence[BatchHandler]) -> None:
    """Feed one micro-batch to several sinks, computing it once.

    The batch is kept in memory (spilling to disk) while the sinks run and
    released afterwards, even when a sink fails.
    """
    cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for sink in sinks:
            sink(cached, batch_id)
    finally:
        cached.unpersist()


def merge_batches(
    stream: DataFrame,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame],
    targets: Sequence[tuple[TableSpec, Callable[[DataFrame], DataFrame]]],
    replace_keys: bool = False,
    on_write: Callable[[str], None] | None = None,
) -> dict:
    """Upsert each micro-batch into one or more tables, so that a run stopped at any point can be repeated.

    ``transform`` makes the batch's rows, once; each target is a table and a
    function that picks its rows from them. The merged rows of all tables are
    staged beside the checkpoint first, then the batch is noted as staged, and
    only then are the tables written. A batch that the stream replays after a
    failure is merged again if no table was touched, and otherwise only written
    again from what was staged: its rows never meet themselves in the tables. So
    a batch is applied exactly once, repeated keys included, and one that any
    table refuses changes none of them.

    ``on_write`` is told the name of each table after it is written. Only the
    last batch stays staged.
    """
    folder = f"{checkpoint.rstrip('/')}/staged"

    def staged_batch(session: SparkSession) -> int | None:
        try:
            noted = session.read.schema("batch_id long").parquet(f"{folder}/complete").first()
        except AnalysisException:
            return None
        return noted and noted[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if staged_batch(session) != batch_id:
            stage = lambda spec, pick: lambda rows, _: stage_upsert(
                session, spec, pick(rows), f"{folder}/{spec.name}", replace_keys=replace_keys
            )
            fan_out(transform(batch), batch_id, [stage(spec, pick) for spec, pick in targets])
            note = session.createDataFrame([(int(batch_id),)], "batch_id long").coalesce(1)
            note.write.mode("overwrite").parquet(f"{folder}/complete")
        for spec, _ in targets:
            publish_staged(session, spec, f"{folder}/{spec.name}")
            if on_write:
                on_write(spec.name)

    return stream_upsert(stream, checkpoint, handle)
