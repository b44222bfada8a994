"""What each filter removes, at each place in each order of the filters.

The sets of filters that have run already are the states of a lattice, and an
order is a path through it from no filter to all.  What a filter removes depends
on the state alone, so it is counted once for each edge and not for each order.
The number of orders that pass an edge is the number that reach its state times
the number that leave the next one; weighted by it, removals over the edges of
a filter sum up to its Shapley value.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.llm.common import stage, words_of
from brickyard.sources.tables import read_table

MOST_FILTERS = 7  # their orders are listed, 5040 at most


def path_counts(n: int, first: Collection[tuple[int, int]] = ()) -> dict[tuple[int, int], int]:
    """How many orders of ``n`` filters pass each edge: a set of filters that have run, as bits, and the next one.

    ``first`` has pairs of filters of which the former must run before the latter.
    """
    needs = [sum(1 << a for a, b in first if b == f) for f in range(n)]
    reaching, leaving = [1] + [0] * (2 ** n - 1), [0] * (2 ** n - 1) + [1]
    steps = [(state, f) for state in range(2 ** n) for f in range(n) if not state >> f & 1 and needs[f] & ~state == 0]
    for state, f in steps:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(steps):
        leaving[state] += leaving[state | 1 << f]
    return {(state, f): reaching[state] * leaving[state | 1 << f] for state, f in steps}


def audit_filters(rows: DataFrame, filters: Sequence[str], part: str, lost: Sequence[str] = (),
                  first: Collection[tuple[str, str]] = ()) -> DataFrame:
    """A row for each ``part``, order of the filters and step, with what the step's filter does there.

    ``filters`` name boolean columns that are true where a row fails.  Long
    columns: ``kept`` rows after the step, those ``removed`` by it,
    ``redundant`` ones that fail but are gone already, ``unique_fails`` that
    fail no other filter, ``<name>_lost`` removed rows where the boolean column
    ``name`` of ``lost`` is true, and ``shapley``, the filter's removals summed
    over all orders.  ``first`` has pairs of filters that must run in that order.
    Nulls count as false in boolean columns; a null part is a part of its own.
    """
    n = len(filters)
    if not 0 < n <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited, not {n}")
    number = {name: i for i, name in enumerate(filters)}
    first = [(number[a], number[b]) for a, b in first]
    flag = lambda c: F.coalesce(F.col(c), F.lit(False)).cast("int")
    fails = reduce(lambda a, b: a + b, [flag(name) * (1 << i) for name, i in number.items()])
    profile = rows.select(F.col(part).alias("part"), fails.alias("fails"), *[flag(c).alias(c) for c in lost]).groupBy(
        "part", "fails").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in lost])

    # At most 2^n rows for each part from here on, then one for each edge: (state, filter) is numbered state * n + filter.
    passing = path_counts(n, first)
    weights = F.lit([passing.get((state, f), 0) for state in range(2 ** n) for f in range(n)])
    met = profile.withColumn("edge", F.explode(F.sequence(F.lit(0), F.lit(n * 2 ** n - 1))))
    met = met.withColumn("state", F.floor(F.col("edge") / n).cast("int")).withColumn("filter", F.col("edge") % n)
    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    met = met.filter(F.col("state").bitwiseAND(bit) == 0)
    failing, gone = F.col("fails").bitwiseAND(bit) != 0, F.col("fails").bitwiseAND(F.col("state")) != 0
    total = lambda condition, what="n": F.sum(F.when(condition, F.col(what)).otherwise(0))
    edges = met.groupBy("part", "edge", "filter").agg(
        total(~failing & ~gone).alias("kept"), total(failing & ~gone).alias("removed"), total(failing & gone).alias("redundant"),
        total(F.col("fails") == bit).alias("unique_fails"), *[total(failing & ~gone, c).alias(f"{c}_lost") for c in lost])
    weight = F.element_at(weights, F.col("edge") + 1).cast("long")
    edges = edges.withColumn("shapley", F.sum(F.col("removed") * weight).over(Window.partitionBy("part", "filter")))

    steps = []
    for order in permutations(range(n)):
        if all(order.index(a) < order.index(b) for a, b in first):
            name = "".join(filters[f] for f in order)
            steps += [(name, i + 1, sum(1 << x for x in order[:i]) * n + f) for i, f in enumerate(order)]
    listed = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, edge int")
    return edges.join(F.broadcast(listed), "edge").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in lost], "shapley")


def text_failures(docs: DataFrame, id_col: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """The id and ``part`` of each row, and which of five filters its text fails.

    A: fewer than 50 words; B: less than 65 % of the words are distinct; C:
    more than 5 % of the characters are capitals from A to Z; D: one of
    ``#$%&*|`` occurs; E: a row with a smaller id has the same text.  A null
    text is empty, a null part reads ''.  A row without an id is no copy.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = words_of(content)
    capitals = F.length(F.regexp_replace(content, "[^A-Z]+", ""))
    rows = stage(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(content, 256)).alias("digest"), (F.size(words) < 50).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 65 * F.size(words)).alias("B"),
        (100 * capitals > 5 * F.length(content)).alias("C"), content.rlike("[#$%&*|]").alias("D")), "text-failures")
    # Only the first row of each text finds itself here, so however many copies there are, no key is busy.
    originals = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("original", F.lit(True))
    return rows.join(originals, ["digest", "id"], "left").withColumn(
        "E", F.col("id").isNotNull() & F.col("original").isNull()).drop("digest", "original")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters interact in each source of the documents, and how many good and toxic ones they remove."""
    failures = text_failures(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(failures.join(labels, "id", "left"), "ABCDE", "part", ["good", "toxic"])
