"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.session import scratch_path

# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that ``stage`` wrote
_inside: ContextVar[list[DataFrame] | None] = ContextVar("inside", default=None)  # those of the innermost ``finished``


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the writes inside go when each write ends, not when Spark's driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a scan of the copy.

    Later steps then read stored rows: lineage ends here, a lost executor
    costs only its running tasks, and values that depend on how rows were dealt
    over tasks (row ids, range partitions) can't change on a second evaluation.
    """
    path = scratch_path(df.sparkSession, label)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    copy = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[copy] = path
    if (inside := _inside.get()) is not None:
        inside.append(copy)
    return copy


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stage`` wrote in this process and that no later step reads."""
    for table in tables:
        if path := _folders.pop(table, None):
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def finished(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """``stage`` of what ``build`` returns, without the tables that it staged on the way."""
    tables: list[DataFrame] = []
    token = _inside.set(tables)
    try:
        df = build()
    finally:
        _inside.reset(token)
    result = stage(df, label)
    discard(*tables)
    return result


def row_key(docs: DataFrame, id_col: str = "doc_id") -> Column:
    """What tells a row from all others, however the table is stored: its id (null last), then a hash of all it holds.

    Only rows that are equal in every column share a key.
    """
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                    F.xxhash64(*[F.col(c) for c in docs.columns]).alias("content"))


def rows_with(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows whose ``row_key`` is among ``keys`` (__key and other columns), one for each key; no text is stored on the way."""
    return docs.withColumn("__key", row_key(docs, id_col)).join(keys, "__key").dropDuplicates(["__key"])


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed != "", F.split(trimmed, SPACE + "+")).otherwise(F.array().cast("array<string>"))


def with_running_totals(df: DataFrame, order: list[str], values: list[str], within: str | None = None,
                        label: str = "ordered") -> DataFrame:
    """``df`` with ``<value>_before``: the sum of each of ``values`` over all earlier rows in ``order``.

    With ``within``, sums restart for each of its values, which ``order`` must
    start with.  Rows are dealt over tasks by range and only the tasks' sums
    meet, so neither the table nor a hot group ever lies in one task.  Order by
    enough columns to make rows distinct; rows equal in all of them may change
    places.
    """
    dealt = stage(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), label)
    keys = [within, "__part"] if within else ["__part"]
    sums = dealt.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    earlier = (Window.partitionBy(within) if within else Window.partitionBy()).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stage(sums.select(*keys, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"__{v}") for v in values]),
                    f"{label}-offsets")
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumns({f"{v}_before": F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values})
    return summed.join(offsets, keys).select(
        *df.columns, *[(F.col(f"{v}_before") + F.col(f"__{v}")).alias(f"{v}_before") for v in values])


def joined_spans(spans: Column) -> Column:
    """Spans (kind, start, end) as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
