"""Writers: plain, partitioned, bucketed and clustered tables, idempotent
partition overwrites, upserts by key, and a layout report.

Parquet has no MERGE, so upserts stage the merged result at a new location
and then point the catalog table at it; readers resolving the table by name
switch over in one metadata operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Header CSV, either with a declared schema or with inferred types."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def csv_to_parquet(spark: SparkSession, pairs: Sequence[tuple[str, str]],
                   schemas: dict | None = None) -> dict[str, DataFrame]:
    """Convert each (csv_path, parquet_path) pair and return scans of the Parquet copies."""
    out = {}
    for src, dst in pairs:
        read_csv(spark, src, (schemas or {}).get(src)).write.mode("overwrite").parquet(dst)
        out[dst] = spark.read.parquet(dst)
    return out


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      sort_within: Sequence[str] = (), dealt: bool = False) -> None:
    """Partitioned Parquet write.

    With ``spark.sql.sources.partitionOverwriteMode=dynamic`` an overwrite only
    replaces the partitions present in ``df``, so rerunning a day is idempotent.
    Rows are clustered by the partition columns with a ``rebalance`` hint:
    adaptive execution splits a large or hot partition value over several
    tasks and merges small ones, so no single day lands in one task and the
    output does not shatter into tiny files.  Rows that a shuffle has ``dealt``
    by these columns already are written as they lie.
    """
    out = df if dealt else df.hint("rebalance", *by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    (out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(context._jsc.hadoopConfiguration()).exists(folder)


def has_partition(spark: SparkSession, path: str, column: str, value) -> bool:
    """Whether a table stored at ``path`` has a partition for ``value``."""
    return path_exists(spark, f"{path}/{column}={value}")


def write_clustered(df: DataFrame, path: str, by: Sequence[str], sort_by: Sequence[str],
                    partition_by: Sequence[str] = ()) -> None:
    """Sort inside files (lowest cardinality first) so run-length encoding compresses well.

    Rows are clustered with a ``rebalance`` hint, which adaptive execution
    turns into evenly sized tasks; every file is still sorted.
    """
    cluster = list(partition_by) or list(by)
    out = df.hint("rebalance", *cluster) if cluster else df
    out = out.sortWithinPartitions(*(list(partition_by) + list(sort_by)))
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, keys: Sequence[str], buckets: int = 16,
                   sort_by: Sequence[str] | None = None, one_file_per_bucket: bool = False) -> DataFrame:
    """Hash-bucketed, sorted catalog table; joins of tables bucketed alike on
    the same key skip the shuffle.  Returns a scan of the saved table.

    By default every write task emits its own sorted file per bucket, so the
    write stays fully parallel; ``one_file_per_bucket`` first shuffles into
    exactly ``buckets`` tasks, which suits small tables only.
    """
    out = df.repartition(buckets, *keys) if one_file_per_bucket else df
    (out.write.mode("overwrite")
        .bucketBy(buckets, *keys).sortBy(*(sort_by or keys))
        .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def save_table(df: DataFrame, table: str, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create-as-select of an external Parquet table at ``path``."""
    writer = df.write.mode("overwrite").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Idempotent INSERT OVERWRITE of the partitions present in ``df``.

    ``insertInto`` is positional, so columns are put in the table's order first.
    """
    spark = df.sparkSession
    cols = spark.table(table).columns
    with_dynamic = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*cols).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", with_dynamic)


def merge_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                 set_cols: Sequence[str]) -> DataFrame:
    """ON CONFLICT DO UPDATE as a join.

    Keys in both: ``set_cols`` take the update's value, even NULL; other
    columns keep the target's.  Keys only in ``updates`` are inserted whole;
    keys only in ``target`` stay unchanged.  One full outer join, no MERGE.
    """
    t = target.withColumn("_in_t", F.lit(True))
    u = updates.select(*[F.col(c).alias(f"_u_{c}") for c in updates.columns]).withColumn("_in_u", F.lit(True))
    cond = [t[k] == u[f"_u_{k}"] for k in keys]
    joined = t.join(u, cond, "full")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.coalesce(F.col(c), F.col(f"_u_{c}")).alias(c))
        elif c in set_cols:
            cols.append(F.when(F.col("_in_u"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(F.col("_in_t"), F.col(c)).otherwise(F.col(f"_u_{c}")).alias(c))
    return joined.select(*cols)


def swap_table_location(spark: SparkSession, table: str, new_path: str) -> None:
    """Point a catalog table at a new location: one metadata change for readers."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(table)


def publish_version(spark: SparkSession, name: str, path: str) -> None:
    """Let readers of ``name`` see the Parquet files at ``path``, partitioned or not, from now on.

    The name is a view, so replacing it is one metadata change and needs no
    registration of partitions.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def layout_report(spark: SparkSession, layouts: dict[str, str]) -> DataFrame:
    """Bytes and file count per stored layout, from the scan's file metadata."""
    frames = []
    for name, path in layouts.items():
        files = (spark.read.parquet(path)
                 .select(F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_size").alias("file_size"))
                 .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("file_size")))
        frames.append(files.agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"),
                                F.sum("rows").alias("rows"))
                      .withColumn("layout", F.lit(name)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("layout", "files", "bytes", "rows")
