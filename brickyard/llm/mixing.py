"""Mixing sources to target weights by Pareto order sampling.

A source whose target is above its size gives each document whole copies for
certain.  What is left to fill is a sample of fixed size: documents are ranked
by their random odds divided by their inclusion odds, and taken in that order
up to the target.  Inclusion follows a preference, by default for longer documents.  Documents stay whole: the one that crosses the target is
taken if the source ends nearer to it that way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.llm.common import WORD, finished, row_key, rows_with, stage, with_running_totals
from brickyard.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5  # size of the mix over the size of all sources
MOST = 2.0  # a source gives at most so many times its size
SURE = 1 - 1e-9  # largest probability of inclusion, so that odds stay finite


def by_length(size: Column) -> Column:
    """Preference for longer documents, which teach more context: one of 1,000 words counts twice as much as one of 30."""
    return F.log2(size + 2)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``sizes`` (source, source_size) with a number and the ``target`` size of each source.

    Sources in code point order, null last, get ``weights`` in turn.  They
    split ``share`` of all sizes by weight; none gets above ``most`` times its
    size, and the excess goes to the others by weight.
    """
    in_order = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    # Sources fill up in the order of their limit over their weight; the rest split what is left.
    by_limit = Window.partitionBy().orderBy("__limit_level", "source_no")
    filled = F.coalesce(F.sum("__limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("__weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
            .withColumn("__weight", weight).withColumn("__limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("__limit_level", F.col("__limit") / F.col("__weight"))
            .withColumn("__level", (F.sum("source_size").over(everything) * share - filled) / open_weight)
            .withColumn("__level", F.max(F.when(F.col("__limit_level") > F.col("__level"), F.col("__level"))).over(everything))
            .withColumn("target", F.when(F.col("__level").isNull(), F.col("__limit"))
                        .otherwise(F.least("__limit", F.col("__weight") * F.col("__level"))))
            .select("source", "source_no", "source_size", "target"))


def random_share(seed: int, *columns: str) -> Column:
    """A number in (0, 1) that depends on ``seed`` and the row's values alone, so reruns agree."""
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return (F.call_function("shiftrightunsigned", bits, F.lit(11)) + F.lit(0.5)) / F.lit(float(1 << 53))


def mix(sized: DataFrame, targets: DataFrame, id_col: str = "doc_id", preference: Column | None = None,
        seed: int = 17) -> DataFrame:
    """How much the mix takes of each row of ``sized`` (id, source, size).

    Adds source_size, target and ``taken``, repeats counted.  A row's
    probability of being in its source's sample is in proportion to
    ``preference``, a positive value from its columns; without one all
    rows are alike.  Rows are taken whole, so a source misses its target by
    half of one row's size at most.  Rows of size 0 give nothing.
    """
    preferred = (preference if preference is not None else F.lit(1.0)).cast("decimal(18,6)")  # its sums don't depend on their order
    sized = sized.withColumn("__preferred", preferred)
    weights = sized.groupBy("source").agg(F.sum(F.col("__preferred") * F.col("size")).cast("double").alias("__weight"))
    targets = targets.join(weights, targets["source"].eqNullSafe(weights["source"])).drop(weights["source"])
    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    goal = F.round("target").cast("long")
    # Whole copies that are certain, and what a sample then has to fill.
    known = known.withColumn("__copies", F.coalesce(F.floor(F.try_divide(goal, F.col("source_size"))), F.lit(0)))
    known = known.withColumn("__open", goal - F.col("__copies") * F.col("source_size"))
    share = F.try_divide(F.col("__open") * F.col("__preferred").cast("double"), F.col("__weight"))
    inclusion = F.least(F.greatest(share, F.lit(1e-12)), F.lit(SURE))
    u = random_share(seed, id_col, "size")
    ranked = known.withColumn("__rank", u / (1 - u) / (inclusion / (1 - inclusion)))
    ranked = with_running_totals(ranked, ["source_no", "__rank", id_col, "size"], ["size"], "source_no", "mix")
    # Whether the target is nearer to the row's end than to its start; once that fails, it fails for all later rows.
    sampled = (2 * F.col("size_before") + F.col("size") <= 2 * F.col("__open")).cast("long")
    return ranked.withColumn("taken", ((F.col("__copies") + sampled) * F.col("size")).cast("long")).select(
        *[c for c in sized.columns if c != "__preferred"], "source_size", "target", "taken")


def mix_by_words(docs: DataFrame, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """``mix`` of documents (id, text, source) whose size is their number of words; null texts have none.

    Inclusion follows ``by_length``.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = stage(docs.select(id_col, "source", size.alias("size")), "document-sizes")
    totals = stage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "source-targets")
    return mix(sized, totals, id_col, by_length(F.col("size")), seed)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mix itself: ``docs`` with a row for each copy taken; which ones doesn't depend on how the table is stored."""
    keyed = docs.select(row_key(docs, id_col).alias("__key"), "text", "source")
    copies = F.sum(F.expr("taken div size")).cast("int").alias("__copies")  # of rows that are repeated, together
    taken = finished(lambda: mix_by_words(keyed, "__key").filter("taken > 0").groupBy("__key").agg(copies), "taken-copies")
    return rows_with(docs, taken, id_col).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document, in words."""
    return mix_by_words(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
