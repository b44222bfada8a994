"""Shards along a Hilbert curve over several metadata dimensions.

Each dimension is quantised into cells of near equal row counts that keep its
order.  Rows are sorted by the index of their cell on the curve and cut into
runs, so a shard covers a narrow range of every dimension at once and readers
skip most files whichever dimension they filter on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.common import stage, with_running_totals
from brickyard.sources.tables import read_table

BITS = 4  # cells of a dimension, as a power of two
SHARDS = 24


def curve_steps(n: int) -> list[int]:
    """The curve in ``n`` dimensions as a table of steps, for each state and corner of a cube.

    A state is the corner where the curve enters the cube and the direction in
    which it leaves.  An entry holds the corner's place on the curve in its
    lowest ``n`` bits and the next state above them.
    """
    size, mask = 1 << n, (1 << n) - 1
    gray = lambda i: i ^ (i >> 1)
    place = {gray(i): i for i in range(size)}
    turn = lambda x, by: ((x << by % n) | (x >> (n - by % n))) & mask
    ones = lambda i: (~i & (i + 1)).bit_length() - 1  # trailing ones
    enter = lambda w: gray(2 * ((w - 1) // 2)) if w else 0
    leave = lambda w: (ones(w) if w % 2 else ones(w - 1)) % n if w else 0
    steps = []
    for state in range(size * n):
        entry, direction = divmod(state, n)
        for corner in range(size):
            w = place[turn(corner ^ entry, n - (direction + 1) % n)]
            after = (entry ^ turn(enter(w), direction + 1)) * n + (direction + leave(w) + 1) % n
            steps.append(after << n | w)
    return steps


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Index along the curve of a point given by whole numbers below ``2 ** bits``."""
    n = len(cells)
    steps = F.array(*[F.lit(s) for s in curve_steps(n)])

    def step(state: Column, level: Column) -> Column:
        corner = sum((F.call_function("shiftright", c.cast("int"), level).bitwiseAND(1) * (1 << j)
                      for j, c in enumerate(cells)), F.lit(0))
        entry = F.element_at(steps, state["at"] * (1 << n) + corner + 1)
        return F.struct((state["index"] * (1 << n) + entry.bitwiseAND((1 << n) - 1)).cast("long").alias("index"),
                        F.shiftright(entry, n).alias("at"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("at"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, step)["index"]


def cells_of(docs: DataFrame, dimension: str, bits: int = BITS) -> DataFrame:
    """Each value of ``dimension`` with its cell, from the share of rows before it; null is a value too."""
    counts = docs.groupBy(dimension).agg(F.count(F.lit(1)).alias("n"))
    before = stage(with_running_totals(counts, [dimension], ["n"], label=f"cells-{dimension.strip('_')}"), "cells")
    total = before.agg(F.max(F.col("n_before") + F.col("n"))).first()[0] or 1
    return before.select(F.col(dimension).alias("__value"),
                         F.floor((F.col("n_before") + F.col("n") / 2) * (1 << bits) / total).cast("int").alias(f"__cell_{dimension}"))


def hilbert_shards(docs: DataFrame, dimensions: list[str], order: list[str], shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in it, gapless from 0.

    Rows lie along the curve over ``dimensions``, then by ``order``, which
    should make them distinct.  Row counts of shards differ by one at most.
    Null values form a cell of their own; an empty table stays empty.
    """
    placed = docs
    for dimension in dimensions:
        cells = cells_of(docs, dimension)
        placed = placed.join(cells, placed[dimension].eqNullSafe(cells["__value"])).drop("__value")
    cells = [f"__cell_{d}" for d in dimensions]
    placed = placed.withColumn("__curve", hilbert_index([F.col(c) for c in cells])).drop(*cells).withColumn("__row", F.lit(1))
    ranked = with_running_totals(placed, ["__curve", *order], ["__row"], label="curve")
    total = docs.count()
    shard = F.expr(f"cast(__row_before * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * cast({total} as bigint) + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).withColumn("slot", F.col("__row_before") - first).select(
        *docs.columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, rows in the order of their slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document along source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = stage(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "document-metadata")
    docs = docs.withColumn("size_class", F.floor(F.log2("size") * 4).cast("int"))
    return hilbert_shards(docs, ["source", "lang", "size_class"], ["text_crc32", "size", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang")
