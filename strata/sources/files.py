"""Readers for landing folders (CSV, JSON lines, Parquet) and stored tables.

Streaming readers are Structured Streaming file sources: each run picks up the
files that arrived since the checkpoint, oldest first. ``max_files_per_trigger``
caps the files per micro-batch; a file is never split across batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _rate(reader, max_files_per_trigger: int | None, max_bytes_per_trigger: int | None):
    if max_files_per_trigger is not None and max_bytes_per_trigger is not None:
        raise ValueError("a file source takes either a file cap or a byte cap per micro-batch, not both")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader


def csv_scan(spark: SparkSession, path: str, infer_schema: bool = True) -> DataFrame:
    """Batch read of a CSV folder with a header line and, by default, type inference."""
    return spark.read.option("header", True).option("inferSchema", infer_schema).option("multiLine", True).csv(path)


def raw_file_query(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """SQL directly on landing files with default options: a CSV header comes back as a data row."""
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")


def csv_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream new CSV files with a header line.

    Without a schema, one batch read infers it first; it is then fixed for the
    stream. Each file's header is checked against the schema's names, so a file
    whose columns differ fails the run instead of shifting values.
    """
    if schema is None:
        schema = csv_scan(spark, path).schema
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
    )
    return _rate(reader, max_files_per_trigger, None).csv(path)


def csv_stream_by_name(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None, spare_columns: int = 64
) -> DataFrame:
    """Stream new CSV files whose headers differ, each value under the name that its own file's header gives it.

    Columns of ``schema`` that a file lacks are NULL for its rows, and columns that
    ``schema`` lacks are ignored, wherever they stand. Quotes within quoted fields
    are doubled; an empty field is NULL; text that does not read as a column's
    declared type is NULL. A header that names a column twice, or that has more than
    ``spare_columns`` columns beyond the schema's number, fails the run.

    A file is read by one task, in order: its first record is its header.
    """
    width = len(schema) + spare_columns
    texts = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width + 1)])
    reader = spark.readStream.schema(texts).option("multiLine", True).option("escape", '"').option("maxColumns", max(20480, width + 1))
    files = _rate(reader, max_files_per_trigger, None).csv(path)
    names = schema.names

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places = None, {}
        for batch in batches:
            paths = batch.column("_path").dictionary_encode()
            code = np.asarray(paths.indices)
            starts = [0, *(np.flatnonzero(np.diff(code)) + 1).tolist()] if len(code) else []
            for start, end in zip(starts, [*starts[1:], len(code)]):
                if paths.dictionary[code[start]].as_py() != current:
                    current = paths.dictionary[code[start]].as_py()
                    header = [batch.column(i)[start].as_py() for i in range(width + 1)]
                    header[0] = (header[0] or "").removeprefix("\ufeff")
                    places = {name: i for i, name in enumerate(header) if name in names}
                    if header[width] is not None or len(places) < sum(name in names for name in header):
                        raise ValueError(f"{current}: its header names a column twice or has over {width} columns")
                    start += 1
                rows = batch.slice(start, end - start)
                nothing = pa.nulls(rows.num_rows, pa.string())
                yield pa.RecordBatch.from_arrays([rows.column(places[n]) if n in places else nothing for n in names], names)

    by_name = T.StructType([T.StructField(name, T.StringType()) for name in names])
    found = files.withColumn("_path", F.col("_metadata.file_path")).mapInArrow(bind, by_name)
    return found.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema])


def json_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of line-delimited JSON, inferring the schema unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream new line-delimited JSON files with a declared schema.

    A field declared as string keeps a nested object as its JSON text; an
    invalid line gives a row of NULLs.
    """
    reader = spark.readStream.schema(schema)
    return _rate(reader, max_files_per_trigger, None).json(path)


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of a landing folder in a columnar or text format.

    ``file_glob`` restricts the stream to matching file names, for folders that
    hold several feeds.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return _rate(reader, max_files_per_trigger, None).format(fmt).load(folder)


def table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream rows appended to a table written by a streaming file sink (an append-only bronze table)."""
    reader = spark.readStream.schema(schema)
    return _rate(reader, max_files_per_trigger, max_bytes_per_trigger).parquet(path)
