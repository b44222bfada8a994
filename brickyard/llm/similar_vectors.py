"""Near-duplicate vectors by collisions on many sorted projections.

Vectors at a small angle lie close together on any random line.  Each table
deals the vectors into cells by several coarse lines and sorts every cell by one
more; two vectors collide where they share a cell and one lies in the window
around the other.  Pairs with enough collisions over all tables are compared in
full.  How many are enough follows from the chance that a pair right at the
threshold collides, so that the wanted share of such pairs is found.

A task that holds a cell has both vectors of each pair in it, and so can count
their collisions in the other tables too.  The first table where a pair collides
decides on it.  Tasks return links by vector and the ends of connected groups,
so no row stands for a pair, however many vectors are alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import ceil, comb, erf, exp, log, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.common import discard, stage
from brickyard.llm.components import connected
from brickyard.sources.tables import read_table

LEAST_TABLES = 16
RECALL = 0.999  # of pairs right at the threshold; closer ones are found more often
WINDOW = 3.0  # half-width, in standard deviations of the distance between such a pair on a line
CELL = 10.0  # width of a cell on a coarse line, likewise
CELL_ROWS = 64  # unrelated vectors that a cell may hold on average
SLICE = 2048  # larger cells are compared slice by slice
PAIRS = 1 << 18  # compared at once


class Plan(NamedTuple):
    tables: int
    lines: int  # coarse ones for each table
    width: float
    window: float
    collisions: int


def _same_cell(distance: float, width: float) -> float:
    """The chance that two vectors at this distance share a cell of one randomly placed grid on a random line."""
    r = width / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


def plan_for(vectors: int, cosine: float) -> Plan:
    """As many coarse lines as keep cells small for so many vectors, the tables that this takes, and the collisions that a pair needs."""
    near = max(sqrt(2 - 2 * cosine), 1e-6)
    width, window = CELL * near, WINDOW * near
    lines = max(0, round(log(max(vectors / CELL_ROWS, 1)) / -log(_same_cell(sqrt(2), width))))
    p = _same_cell(near, width) ** lines * erf(WINDOW / sqrt(2))
    tables = max(LEAST_TABLES, ceil(log(1 - RECALL) / log(1 - p)))
    missed, enough = (1 - p) ** tables, 1
    while missed + (more := comb(tables, enough) * p ** enough * (1 - p) ** (tables - enough)) <= 1 - RECALL:
        missed, enough = missed + more, enough + 1
    return Plan(tables, lines, width, window, enough)


@lru_cache(8)
def _lines(size: int, plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions of all coarse lines and of the sorted ones, and where the grids start; the same in every task."""
    rng = np.random.default_rng([size, plan.lines, plan.tables])
    coarse = rng.standard_normal((size, plan.tables * plan.lines))
    return coarse, rng.standard_normal((size, plan.tables)), rng.random(plan.tables * plan.lines) * plan.width


def _places(units: np.ndarray, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
    """For each vector its cell in each table, as a hash, and its place on the sorted line there."""
    coarse, fine, starts = _lines(units.shape[1], plan)
    steps = np.floor((units @ coarse + starts) / plan.width).astype(np.int64).view(np.uint64).reshape(len(units), plan.tables, plan.lines)
    numbers = np.arange(1, plan.tables + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)  # far apart, unlike steps
    cells = np.broadcast_to(numbers, (len(units), plan.tables)).copy()
    for line in range(plan.lines):
        cells = (cells ^ steps[:, :, line]) * np.uint64(0x9E3779B97F4A7C15)
        cells ^= cells >> np.uint64(32)
    return cells.view(np.int64), units @ fine


def _unit(vector) -> np.ndarray | None:
    """The vector at length 1 in double precision; none for null, zero and non-finite ones."""
    if vector is None or not len(vector):
        return None
    x = np.array([np.nan if v is None else v for v in vector], np.float64)
    largest = np.max(np.abs(x))
    if not np.isfinite(largest) or largest == 0:
        return None
    x = x / largest  # so that squares neither overflow nor vanish
    return x / np.sqrt(x @ x)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n places the smallest that links (a, b) reach from it."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, root[end], least)
            np.minimum.at(root, end, least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _compared(nodes: np.ndarray, copies: np.ndarray, block: np.ndarray, table: np.ndarray, part: np.ndarray, across: np.ndarray,
              units: np.ndarray, plan: Plan, cosine: float) -> pa.RecordBatch:
    """Links of the vectors in whole blocks of rows: (node, links, root)."""
    cells, places = _places(units, plan)
    rows = np.arange(len(nodes))
    order = np.lexsort((places[rows, table], block))
    spread = 4 * (np.abs(places).max() + plan.window) + 1
    numbers = np.cumsum(np.diff(block[order], prepend=block[order][:1]) != 0)
    at = numbers * spread + places[order, table[order]]
    ahead = np.searchsorted(at, at + plan.window, side="right") - rows - 1  # rows of the window after each one
    links, ends = np.zeros(len(nodes), np.int64), []
    total = np.cumsum(ahead)
    cuts = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1], PAIRS)), len(rows)))
    for low, high in zip(cuts, cuts[1:]):
        many = ahead[low:high]
        first = np.repeat(np.arange(low, high), many)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(many) - many, many)
        a, b = order[first], order[second]
        other = (table[a] == table[b]) & (~across[a] | (part[a] != part[b]))
        a, b = a[other], b[other]
        met = (cells[a] == cells[b]) & (np.abs(places[a] - places[b]) <= plan.window)
        here = (met.sum(axis=1) >= plan.collisions) & (met.argmax(axis=1) == table[a])
        a, b = a[here], b[here]
        alike = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
        a, b = a[alike], b[alike]
        links += np.bincount(a, copies[b], len(nodes)).astype(np.int64) + np.bincount(b, copies[a], len(nodes)).astype(np.int64)
        root = _roots(len(nodes), a, b)
        moved = np.flatnonzero(root != rows)
        ends.append((nodes[moved], nodes[root[moved]]))
    linked = np.flatnonzero(links)
    node = np.concatenate([nodes[linked], *[x for x, _ in ends]])
    root = np.concatenate([nodes[linked], *[x for _, x in ends]])
    count = np.concatenate([links[linked], np.zeros(len(node) - len(linked), np.int64)])
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(count), pa.array(root)], ["node", "links", "root"])


def _distinct(vectors: DataFrame, id_col: str, vector: str, label: str) -> DataFrame:
    """(row, id, label, code, size, unit): the vector at length 1 and a hash of it, null where it can't link."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [_unit(v) if known else None for v, known in zip(batch.column(3).to_pylist(), batch.column(2).is_valid().to_pylist())]
            raw = [None if u is None else (u + 0.0).tobytes() for u in units]  # one zero, whatever its sign
            codes = [None if r is None else hashlib.blake2b(r, digest_size=16).digest() for r in raw]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(codes, pa.binary()), pa.array(raw, pa.binary())],
                                             ["row", "id", "label", "code", "unit"])

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in (id_col, label)}
    return vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(label).alias("label"),
                          F.col(vector).alias("vector")).mapInArrow(
        scan, f"row bigint, id {kinds[id_col]}, label {kinds[label]}, code binary, unit binary")


def _links(nodes: DataFrame, plan: Plan, cosine: float, most: int) -> DataFrame:
    """(node, links, root) of ``nodes`` (node, n, label, unit), in several rows for each."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(3).to_pylist()
            sizes = np.array([len(r) // 8 for r in raw])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                cells, _ = _places(np.frombuffer(b"".join(raw[i] for i in rows)).reshape(-1, size), plan)
                group = batch.column(2).to_numpy()[rows, None] ^ (int(size) << 48)
                cell = (cells ^ group).reshape(-1)
                many = batch.take(pa.array(np.repeat(rows, plan.tables)))
                yield pa.RecordBatch.from_arrays([many.column(0), many.column(1), pa.array(cell), pa.array(np.tile(np.arange(plan.tables), len(rows))),
                                                  many.column(3)], ["node", "n", "cell", "table", "unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch.column(0).to_numpy()
            begun = int(np.searchsorted(block, block[-1]))  # the last block may go on in the next batch
            if begun or (waiting and waiting[-1].column(0)[-1].as_py() != block[0]):
                yield from judge([*waiting, batch.slice(0, begun)])
                waiting = []
            waiting.append(batch.slice(begun))
        yield from judge(waiting)

    def judge(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks() if parts else None
        if rows is None or rows.num_rows < 2:
            return
        raw = rows["unit"].to_pylist()
        sizes = np.array([len(r) // 8 for r in raw])
        block, node, n, table, part, across = (rows[c].to_numpy() for c in ("block", "node", "n", "table", "part", "across"))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            units = np.frombuffer(b"".join(raw[i] for i in at)).reshape(-1, size)
            yield _compared(node[at], n[at], block[at], table[at], part[at], across[at], units, plan, cosine)

    entries = nodes.select("node", "n", F.xxhash64("label").alias("label"), "unit").mapInArrow(
        deal, "node bigint, n bigint, cell bigint, table bigint, unit binary")
    # No more cells can be larger than a slice than there are entries over rows in a slice.
    crowded = stage(entries.groupBy("cell").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > most)
                    .select("cell", F.ceil(F.col("rows") / most).cast("int").alias("slices")), "crowded-cells")
    dealt = entries.join(F.broadcast(crowded), "cell", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    # Each slice of a crowded cell meets itself and each other one in a block of its own.
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("node"), F.col("slices"))).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    low, high = F.least("part", "with"), F.greatest("part", "with")
    blocks = dealt.select(F.xxhash64("cell", low, high).alias("block"), "node", "n", "table", "part", (low != high).alias("across"), "unit")
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "node bigint, links bigint, root bigint")


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector: str = "embedding",
                    label: str = "label", most: int | None = None) -> DataFrame:
    """A row for each of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label link when their cosine, in double precision, is at
    least ``cosine``.  ``n_links`` counts the others that link directly,
    repeated rows too; ``component_id`` is the smallest id that links reach, the
    own one included, and ``kept`` marks the row that has it.  No link is
    reported below the threshold; of those right at it one in a thousand may be
    missed.  Null labels, and vectors that are null, empty, zero or hold a null
    or non-finite number, link with nothing, nor do vectors of different length.
    Null ids are never the smallest.  ``most`` rows of a cell are compared at once.
    """
    rows = stage(_distinct(vectors, id_col, vector, label), "unit-vectors")
    # Equal vectors are one node from here on, however many there are.
    classes = stage(rows.filter("code is not null").groupBy("label", "code").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("n")),
                    "vector-classes")
    nodes = stage(classes.join(rows.select("row", "unit"), F.col("node") == F.col("row")).select("node", "n", "label", "unit"), "vector-nodes")
    count, largest = classes.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n"), F.max("n")).first()
    plan = plan_for(largest or 1, cosine)
    found = stage(_links(nodes, plan, cosine, most or max(SLICE, (count or 0) * plan.tables // 500_000)), "vector-links")
    roots = stage(connected(found.select(F.col("node").alias("a"), F.col("root").alias("b"))), "vector-groups")
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = stage(classes.join(totals, "node", "left").join(roots, "node", "left").select(
        "label", "code", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")), "vector-totals")
    members = rows.select("row", "id", "label", "code").join(known, ["label", "code"], "left")
    members = stage(members.select("row", "id", F.coalesce("root", "row").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "vector-members")
    discard(rows, classes, nodes, found, roots, known)
    least = stage(members.groupBy("root").agg(F.min("id").alias("component_id")), "component-ids")
    return members.join(least, "root").select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of the same label at a cosine of 0.98 or more, and each one's number of links."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
