"""Tables on Parquet: specification, creation, reading, registration, upsert and replacement.

A table is a Parquet directory addressed by path and optionally named in the
session catalog. The guarantees are those of plain Parquet files: one writer
per table at a time, no snapshot isolation and no atomic commit across
partitions or tables. A keyed upsert is checked before anything is written, so
a failing upsert leaves the table as it was.

Partitioned tables whose partition columns are part of the merge key are
upserted partition by partition: only the partitions the source touches are
read and rewritten (dynamic partition overwrite); the others keep their files.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.merge import merge_rows, replace_keys_rows


@dataclass(frozen=True)
class TableSpec:
    """Where a table lives and what it holds: name, path, schema, merge keys and partition columns."""

    name: str
    path: str
    schema: T.StructType
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database on demand, optionally at a given location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def create_if_absent(spark: SparkSession, spec: TableSpec) -> None:
    """Create an empty, optionally partitioned table at the spec's path; leave an existing one alone."""
    empty = spark.createDataFrame([], spec.schema)
    writer = empty.write.mode("ignore")
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(spec.path)


def _stored(spark: SparkSession, spec: TableSpec, merge_schema: bool = False) -> DataFrame | None:
    """The stored files as a frame, or None while the table holds no data file.

    By default the declared schema is used, so no file footer is read to plan
    the scan; ``merge_schema`` instead unites the schemas of all files, which
    finds columns added by schema evolution.
    """
    try:
        if merge_schema:
            return spark.read.option("mergeSchema", "true").parquet(spec.path)
        return spark.read.schema(spec.schema).parquet(spec.path)
    except AnalysisException:
        return None


def read_table(spark: SparkSession, spec: TableSpec, merge_schema: bool = False) -> DataFrame:
    """The table's current rows, columns in declared order, then any added by schema evolution.

    Files written by a streaming sink are read through the sink's commit log, so
    only committed files are seen. Pass ``merge_schema`` to see columns that an
    evolving upsert added beyond the declared schema.
    """
    df = _stored(spark, spec, merge_schema)
    if df is None:
        return spark.createDataFrame([], spec.schema)
    return _aligned(df, spec)


def _aligned(df: DataFrame, spec: TableSpec) -> DataFrame:
    declared = {f.name: f.dataType for f in spec.schema.fields}
    cols = []
    for name, dtype in declared.items():
        if name in df.columns:
            c = F.col(f"`{name}`")
            cols.append((c if df.schema[name].dataType == dtype else c.cast(dtype)).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    cols += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*cols)


def register_table(
    spark: SparkSession, database: str, spec: TableSpec, df_schema: T.StructType | None = None
) -> str:
    """Make the stored data queryable as ``database.name`` and refresh what the catalog knows.

    The database is created on demand beside the table's folders
    (``<base>/_catalog/<database>.db`` for a table at ``<base>/<layer>/<name>``),
    on the same shared storage as its tables. Columns added by schema evolution
    are added to the catalog entry, and partitions are recovered so that the
    table shows all of its rows. Returns the qualified name.
    """
    if not spark.catalog.databaseExists(database):
        base = spec.path.rstrip("/").rsplit("/", 2)[0]
        ensure_database(spark, database, f"{base}/_catalog/{database}.db")
    qualified = f"`{database}`.`{spec.name}`"
    schema = df_schema or spec.schema
    if not spark.catalog.tableExists(f"{database}.{spec.name}"):
        parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in spec.partition_by)})" if spec.partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(schema)}) USING parquet{parts} LOCATION '{spec.path}'")
    else:
        known = {c.name for c in spark.catalog.listColumns(f"{database}.{spec.name}")}
        added = [f for f in schema.fields if f.name not in known]
        if added:
            spark.sql(f"ALTER TABLE {qualified} ADD COLUMNS ({_ddl(T.StructType(added))})")
    # Tables written by a streaming sink list their files from the sink's log
    # and are not tracked as partitioned in the catalog.
    columns = spark.catalog.listColumns(f"{database}.{spec.name}")
    if any(c.isPartition for c in columns):
        spark.catalog.recoverPartitions(f"{database}.{spec.name}")
    spark.catalog.refreshTable(f"{database}.{spec.name}")
    return f"{database}.{spec.name}"


def _touched(source: DataFrame, spec: TableSpec):
    """Partition values the source carries (bounded metadata: one row per partition)."""
    rows = source.select(*[F.col(f"`{p}`") for p in spec.partition_by]).distinct().collect()
    return [tuple(r) for r in rows]


def _partition_filter(values, spec: TableSpec):
    cond = F.lit(False)
    for vals in values:
        one = F.lit(True)
        for p, v in zip(spec.partition_by, vals):
            one = one & (F.col(f"`{p}`").isNull() if v is None else (F.col(f"`{p}`") == F.lit(v)))
        cond = cond | one
    return cond


def _conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Declared columns cast to their declared types (a wider source type would break later reads)."""
    declared = {f.name: f.dataType for f in spec.schema.fields}
    return df.select(
        *[
            (F.col(f"`{c}`").cast(declared[c]) if c in declared and df.schema[c].dataType != declared[c] else F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )


def _write(df: DataFrame, spec: TableSpec, dynamic: bool) -> None:
    df = _conform(df, spec)
    if spec.partition_by:
        # Rebalance on the partition columns: adaptive execution then gives each
        # write task one partition value (splitting a hot one, merging small
        # ones), so a task writes about one file of the advisory size instead of
        # one small file per partition value it happens to hold.
        df = df.hint("rebalance", *spec.partition_by)
    writer = df.write.mode("overwrite")
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(spec.path)


def _merged(spark: SparkSession, spec: TableSpec, source: DataFrame, evolve: bool, replace_keys: bool) -> DataFrame | None:
    """What an upsert leaves of the partitions that ``source`` touches (of the whole table, if they are not in its keys)."""
    if not spec.keys:
        raise ValueError(f"table {spec.name} has no merge keys")
    create_if_absent(spark, spec)
    stored = _stored(spark, spec, merge_schema=evolve)
    if stored is None or stored.isEmpty():
        # Nothing stored yet: every source row is an insert.
        extra = [c for c in source.columns if c not in spec.columns]
        if extra and not evolve:
            raise ValueError(f"source columns {extra} are not in table {spec.name}")
        target = spark.createDataFrame([], spec.schema)
        return target.unionByName(source.select(*[F.col(f"`{c}`") for c in source.columns]), allowMissingColumns=True)
    target = _aligned(stored, spec)
    if _by_partition(spec):
        values = _touched(source, spec)
        if not values:
            return None
        target = target.where(_partition_filter(values, spec))
    merge = replace_keys_rows if replace_keys else merge_rows
    return merge(target, source, spec.keys, evolve=evolve)


def _by_partition(spec: TableSpec) -> bool:
    return bool(spec.partition_by) and all(p in spec.keys for p in spec.partition_by)


def upsert(
    spark: SparkSession,
    spec: TableSpec,
    source: DataFrame,
    evolve: bool = False,
    replace_keys: bool = False,
) -> None:
    """Merge ``source`` into the table on ``spec.keys`` and write the result back.

    Default: matched rows take the source values, unmatched source rows are
    inserted and nothing is deleted; a target row matching two or more source
    rows raises before writing. ``replace_keys``: every key group present in the
    source is replaced by the source rows. ``evolve``: new source columns are
    added to the table.
    """
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = _merged(spark, spec, source, evolve, replace_keys)
        if merged is None:
            return
        if _by_partition(spec):
            _write(merged, spec, dynamic=True)
        else:
            # The result reads the table it replaces: cut the lineage into the
            # session's reliable checkpoint folder before overwriting the path.
            _write(merged.checkpoint(eager=True), spec, dynamic=False)
    finally:
        source.unpersist()


def stage_upsert(
    spark: SparkSession, spec: TableSpec, source: DataFrame, folder: str, evolve: bool = False, replace_keys: bool = False
) -> None:
    """Write what :func:`upsert` would put into the table to ``folder`` instead; :func:`publish_staged` then finishes it.

    All that can be refused is refused here, so several tables can be staged
    before any of them changes.
    """
    merged = _merged(spark, spec, source, evolve, replace_keys)
    if merged is None:
        merged = spark.createDataFrame([], spec.schema)
    _conform(merged, spec).write.mode("overwrite").parquet(folder)


def publish_staged(spark: SparkSession, spec: TableSpec, folder: str) -> None:
    """Put staged rows in place of the partitions, or the table, that they were merged from.

    The staged rows stay as they are, so publishing again after a failure gives
    the same table.
    """
    _write(spark.read.parquet(folder), spec, dynamic=_by_partition(spec))


def replace_table(spark: SparkSession, spec: TableSpec, df: DataFrame) -> None:
    """Rebuild the table from a frame that does not read it."""
    _write(df.select(*[F.col(f"`{c}`") for c in df.columns]), spec, dynamic=False)


def replace_groups(spark: SparkSession, spec: TableSpec, groups: DataFrame, rows: DataFrame) -> None:
    """Delete the stored rows of every group in ``groups``, then add ``rows``; doing it again changes nothing.

    ``groups`` has some of the table's columns; a stored row belongs to a group if it
    equals it in all of them, NULL equal to NULL. Only partitions that lose or gain
    rows are rewritten, so groups may lose all rows of a partition. The table must be
    partitioned by one column.
    """
    create_if_absent(spark, spec)
    (partition,) = spec.partition_by
    groups = groups.distinct().persist(StorageLevel.MEMORY_AND_DISK)
    stored = read_table(spark, spec)
    same = reduce(and_, [F.col(f"t.`{c}`").eqNullSafe(F.col(f"g.`{c}`")) for c in groups.columns])
    leaving = stored.alias("t").join(groups.alias("g"), same, "left_semi").select(partition)
    touched = [v for (v,) in leaving.union(rows.select(partition)).distinct().collect()]
    one_partition = lambda v: F.col(f"`{partition}`").eqNullSafe(F.lit(v))
    merged = stored.where(reduce(or_, map(one_partition, touched), F.lit(False))).alias("t").join(groups.alias("g"), same, "left_anti")
    merged = merged.unionByName(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        filled = {v for (v,) in merged.select(partition).distinct().collect()}
        if filled:
            _write(merged, spec, dynamic=True)
        for value in set(touched) - filled:  # overwriting by partition leaves those alone that get no row
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            spark.createDataFrame([], spec.schema).drop(partition).write.mode("overwrite").parquet(f"{spec.path}/{partition}={folder}")
    finally:
        merged.unpersist()
        groups.unpersist()
