"""Exact deduplication by content hash.

Texts are grouped by a 128-bit hash and the row with the smallest id stays.
Equal hashes don't prove equal texts, so the bytes are compared too: grouping
by (hash, text) compares them inside each map task before anything is sent, and
a thousand copies leave that task as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.common import SPACE, finished, row_key, rows_with, stage
from brickyard.sources.tables import read_table


def normalized(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", " ")


def colliding_hashes(docs: DataFrame, content: Column, content_hash: Column) -> DataFrame:
    """Hashes that two or more different contents share."""
    distinct = docs.select(content_hash.alias("hash"), content.alias("content")).groupBy("hash", "content").agg(
        F.count(F.lit(1)))
    return distinct.groupBy("hash").agg(F.count(F.lit(1)).alias("contents")).filter("contents > 1").select("hash")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 content_hash=lambda content: F.md5(content)) -> DataFrame:
    """For each row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row of each group of equal normalised texts has ``kept``: the
    one with the smallest id; a null id comes last, and of rows that repeat
    the smallest id one stays.  Null and empty texts are equal.
    """
    content = normalized(F.col(text))
    rows = stage(docs.select(F.col(id_col), F.monotonically_increasing_id().alias("row"),
                             content_hash(content).alias("hash"), F.sha2(content, 256).alias("text_sha256")),
                 "content-hashes")
    collisions = stage(colliding_hashes(docs, content, content_hash(content)), "hash-collisions")
    variant = F.lit("")
    if not collisions.isEmpty():  # contents under a shared hash are told apart by a second, longer digest
        rows = stage(rows.join(collisions.withColumn("shared", F.lit(True)), "hash", "left"), "content-hashes")
        variant = F.when(F.col("shared"), F.col("text_sha256")).otherwise("")
    told = rows.withColumn("variant", variant)
    first = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), "row"))
    groups = stage(told.groupBy("hash", "variant").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
                   .select("hash", "variant", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"),
                           "group_size"), "content-groups")
    return told.join(groups, ["hash", "variant"]).select(
        id_col, "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the smallest id, however the table is stored."""
    keyed = docs.select(row_key(docs, id_col).alias("__key"), F.col(text).alias("text"))
    kept = finished(lambda: exact_groups(keyed, "__key").filter("kept").select("__key"), "kept-texts")
    return rows_with(docs, kept, id_col).drop("__key")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stands for its text, over all documents."""
    return exact_groups(read_table(spark, data_dir, "documents"))
