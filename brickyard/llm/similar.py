"""Exact self-join of documents by the Jaccard similarity of their word n-grams.

The universe of n-gram hashes is cut into segments.  Two sets that are similar
enough differ in at most ``H`` n-grams, a bound that follows from their size
band.  With more segments than that, some segment has the same subset in both
(the pigeonhole principle), and a join on (segment, subset) finds every
similar pair.  A segment that also indexes its subset without each one of its
members tolerates a difference, so it stands for two plain ones: more entries,
but fewer chance matches.  A cost model picks the mix for each band.

Subsets that very many documents share cost most and tell least.  Bands have
``slack`` segments more than they need, so similar sets match in more than
``slack`` of them; each document leaves out that many of its most shared subsets
and still loses no pair.  Candidates are first compared by short sketches, which
rule out most chance matches, and what is left by whole n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.common import discard, finished, row_key, rows_with, stage
from brickyard.llm.components import connected
from brickyard.sources.tables import read_table

# Cost model: the share of documents that have text in common with a given one, and how much of it.
RELATED, COMMON = 1e-4, 0.3
BAND_RATIO = 1.3
FILTER_BITS = 1 << 26
LARGEST = 1 << 40  # set size
SLICES = 4  # of the pairs to compare; the sets of one slice at a time are on disk
SKETCH_BITS = 1024
FEW = 32  # sets of a bucket that are compared in pairs; those of a larger one are told apart by its hub
BLOCK_SETS, BLOCK_GRAMS = 512, 1 << 18  # of connected sets that one task compares with another block

LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Band(NamedTuple):
    low: int  # set sizes
    high: int
    units: int  # segments that index their subsets alone, and twice those that also do without one member
    deletions: int  # so many of the latter, the first ones
    slack: int


@lru_cache
def segment_starts(units: int, deletions: int) -> np.ndarray:
    """Where the segments start in the universe of hashes; each has a share by its units."""
    widths = np.ones(units - deletions)
    widths[:deletions] = 2
    return (np.concatenate([[0], np.cumsum(widths)[:-1]]) / units * 2.0 ** 64).astype(np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache
def bands(percent: int, documents: int) -> list[Band]:
    """The size bands for a similarity of ``percent`` %, with the cheapest mix of segments for so many documents."""
    out, low = [], 1
    ratio = max(BAND_RATIO, 100 / percent)
    while low < LARGEST:
        high = max(low, math.floor(low * ratio))
        differ = 2 * high * (100 - percent) // (100 + percent)  # so many members at most
        units = differ + 1
        empty = units * math.exp(-low / units)  # segments without a member, on average
        slack = 0 if differ == 0 else math.ceil(empty + 2 * math.sqrt(empty) + 0.02 * units)
        units += slack

        def cost(deletions: int) -> float:
            per_unit = high / units
            alike = (units - 2 * deletions) * COMMON ** per_unit
            alike += deletions * COMMON ** (2 * per_unit) * (1 + 2 * per_unit / COMMON)
            return units - deletions + 2 * per_unit * deletions + documents * RELATED * alike

        deletions = min({0, units // 4, units // 2}, key=cost)
        out.append(Band(low, high, units, deletions, slack))
        low = high + 1
    return out


class Powers:
    """Powers of the hash base and of its inverse, as many as the longest text so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            factors = np.array([[BASE], [INVERSE]], np.uint64).repeat(size, axis=1)
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1, dtype=np.uint64)
        return self.up[:n], self.down


POWERS = Powers()


def ngram_hashes(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``n``-word sequences of a text, A-Z in lower case.

    A text of fewer words gives one hash of all of them; one without words none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(LOWER), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 32
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up, out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * down[starts])
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        grams = grams * np.uint64(BASE) + words[i:len(words) - n + 1 + i]
    return np.unique(_mixed(grams + np.uint64(n)))


def signatures(grams: np.ndarray, band: Band, number: int) -> np.ndarray:
    """Hashes of (band, segment, subset), and of subsets without one member where the band indexes them."""
    values = _mixed(grams ^ np.uint64(BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    starts = np.searchsorted(grams, segment_starts(band.units, band.deletions))
    ends = np.append(starts[1:], len(grams))
    subsets = sums[ends] - sums[starts]
    names = np.arange(len(subsets), dtype=np.uint64) * np.uint64(INVERSE) + np.uint64(number * 0xD1B54A32D192ED03 % (1 << 64))
    keys = [subsets + names]
    if band.deletions:
        upto = ends[band.deletions - 1]
        segment = np.searchsorted(ends[:band.deletions], np.arange(upto), side="right")
        keys.append((subsets + names)[segment] - values[:upto])
    return _mixed(np.concatenate(keys)).view(np.int64)


def sketch_of(grams: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` parts of a set whether its count is odd: sets differ in at least as many members as sketches in bits."""
    odd = np.bincount((_mixed(grams) & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _fingerprints(docs: DataFrame, id_col: str, text: str, n: int, percent: int, documents: int) -> DataFrame:
    """Each document's set size, a 128-bit fingerprint and a sketch of its set, and its keys in its own and in the next band."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, seen = bands(percent, documents), set()
        highs = [b.high for b in plan]
        for batch in batches:
            sizes, firsts, seconds, places, own, following, sketches = [], [], [], [], [], [], []
            for value in batch.column(3):
                grams = ngram_hashes(value.as_py(), n)
                size = len(grams)
                place = int(np.searchsorted(highs, size))
                first = int(np.sum(grams, dtype=np.uint64).view(np.int64)) if size else 0
                second = int(np.sum(_mixed(grams), dtype=np.uint64).view(np.int64)) if size else 0
                fresh = size and (first, second) not in seen  # a task gives the keys and sketch of equal sets once
                seen.add((first, second))
                near = fresh and percent * plan[place + 1].low <= 100 * size
                for out, x in zip((sizes, firsts, seconds, places), (size, first, second, place)):
                    out.append(x)
                own.append(signatures(grams, plan[place], place) if fresh else np.zeros(0, np.int64))
                following.append(signatures(grams, plan[place + 1], place + 1) if near else np.zeros(0, np.int64))
                sketches.append(sketch_of(grams) if fresh else np.zeros(0, np.int64))
            lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)]), pa.int32()),
                                              pa.array(np.concatenate(x) if x else np.zeros(0, np.int64))) for x in (own, following, sketches)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(firsts, pa.int64()), pa.array(seconds, pa.int64()),
                 pa.array(places, pa.int32()), *lists],
                ["id", "row", "row_hash", "size", "first", "second", "band", "own", "following", "sketch"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.xxhash64(id_col, text).alias("row_hash"), F.col(text)).mapInArrow(
        scan, f"id {kind}, row bigint, row_hash bigint, size bigint, first bigint, second bigint, band int, "
              "own array<bigint>, following array<bigint>, sketch array<bigint>")


def _filter_of(hashes: DataFrame) -> Broadcast:
    """A bitmap of one column of hashes; it has ``FILTER_BITS`` bits however many there are."""
    bit = F.pmod(hashes.columns[0], F.lit(FILTER_BITS))
    parts = hashes.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(32767))).collect()
    bitmap = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for part, bits in parts:
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def _hits(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that the bitmap may hold; it misses none that it holds."""
    bits = hashes & (FILTER_BITS - 1)
    return np.flatnonzero(bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)


def _entries(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """(ref, key) of nearly only the ``shared`` keys: twice the row for its own band, and one more for the next."""
    bitmap = _filter_of(shared.select("key"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in (0, 1):
                lists = batch.column(1 + number)
                keys = lists.flatten().to_numpy()
                refs = np.repeat(batch.column(0).to_numpy() * 2 + number, lists.value_lengths().to_numpy())
                hits = _hits(bitmap.value, keys)
                yield pa.RecordBatch.from_arrays([pa.array(refs[hits]), pa.array(keys[hits])], ["ref", "key"])

    return sets.select("row", "own", "following").mapInArrow(read, "ref bigint, key bigint")


def _buckets(sets: DataFrame, classes: DataFrame, plan: list[Band]) -> DataFrame:
    """(key, node, n) of the subsets that several sets share, without the most shared ones that each set can spare.

    Similar sets have more than ``spare`` keys in common, so each leaves out its
    last ``spare`` in one order for all, the rarest first: the first common key
    stays in both.  A set with no more shared keys than that has no partner.
    """
    keys = sets.select(F.explode("own").alias("key")).unionAll(sets.select(F.explode("following").alias("key")))
    shared = stage(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "shared-subsets")
    # No more keys than the document has segments and n-grams.
    ordered = _entries(sets, shared).join(shared, "key").groupBy("ref").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    # A match in a segment that tolerates a difference stands for two.
    spares = F.array(*[F.lit(b.slack // 2 if b.deletions else b.slack) for b in plan])
    spare = F.element_at(spares, F.col("band") + (F.col("ref") % 2).cast("int") + 1)
    kept = (ordered.withColumn("row", F.floor(F.col("ref") / 2)).join(classes.select("row", "node", "band"), "row")
            .select("node", F.explode(F.slice("keys", F.lit(1), F.greatest(F.size("keys") - spare, F.lit(0)))).alias("x")))
    buckets = stage(kept.groupBy("x.key", "node").agg(F.max("x.n").alias("n")), "buckets")
    discard(shared)
    return buckets


def _grams_of(docs: DataFrame, wanted: DataFrame, n: int, id_col: str, text: str) -> DataFrame:
    """The whole sets of the ``wanted`` nodes (node, id, row_hash), read again from their texts.

    A bitmap of their hashes goes to the scan, so that few other rows, copies
    of the same texts included, are cut into sets and sent to the join that decides.
    """
    bitmap = _filter_of(wanted.select("row_hash"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = _hits(bitmap.value, batch.column(1).to_numpy())
            for rows in np.array_split(hits, len(hits) // 256 + 1):
                found = batch.take(pa.array(rows))
                grams = pa.array([ngram_hashes(t.as_py(), n).view(np.int64) for t in found.column(2)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([found.column(0), found.column(1), grams], ["id", "row_hash", "grams"])

    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("row_hash"), F.col(text).alias("whole"))
    kind = docs.schema[id_col].dataType.simpleString()
    found = hashed.mapInArrow(read, f"id {kind}, row_hash bigint, grams array<bigint>")
    # Equal structs may hold a null id, and repeated rows become one on the way to the join.
    key = F.struct("id", "row_hash").alias("key")
    return found.select(key, "grams").dropDuplicates(["key"]).join(wanted.select(key, "node"), "key").select("node", "grams")


def _with_grams(pairs: DataFrame, grams: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with the sets of both ends."""
    for end in (a, b):
        pairs = pairs.join(grams.select(F.col("node").alias(end), F.col("grams").alias(f"grams_{end}")), end)
    return pairs


def _similar(a: str, b: str, percent: int) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= percent * (F.size(a) + F.size(b) - common)


def _prefixes(size: Column, n: Column, percent: int, growth: Column | int = 0) -> tuple[Column, Column]:
    """How many of a set's ``n`` differences count as early, and as many as a link allows plus one; in whole numbers.

    ``growth`` is by how many members the set is larger than its hub.
    """
    size, n = size.cast("long"), n.cast("long")
    whole = lambda x, by: F.floor((x - x % by) / by)
    most = whole(size * (100 - percent), percent) + 1
    shared = whole(n * (100 + percent) - growth * (100 - percent), 2 * (100 + percent))  # a partner has more of them than that
    return F.least(n - shared, most).cast("int"), F.least(n, most).cast("int")


def _slice_of(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SLICES))


def _in_slices(pairs: DataFrame, ends: tuple[str, str], sets_of: Callable[[DataFrame], DataFrame],
               compare: Callable[[DataFrame, DataFrame], DataFrame], label: str) -> list[DataFrame]:
    """What ``compare`` makes of ``pairs`` and the sets at their ends, slice by slice; pairs with one second end stay together."""
    parts = []
    for number in range(SLICES):
        some = pairs.filter(_slice_of(ends[1]) == number)
        nodes = stage(some.select(F.explode(F.array(*ends)).alias("node")).distinct(), "slice-nodes")
        if not nodes.isEmpty() or not parts:
            grams = stage(sets_of(nodes), "candidate-sets")
            parts.append(stage(compare(some, grams), label))
            discard(grams)
        discard(nodes)
    return parts


def _differences(tried: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """Each set compared with its ``hub``: whether they link, and in which members they differ.

    Let ``a`` and ``b`` be similar, with ``b`` not linked to the hub.  Then what
    tells them from the hub is mostly the same: over half of ``a``'s
    differences (less a little if ``a`` is larger than the hub) are ``b``'s too.  So the two meet
    in the first few of their differences, in any fixed order: ``short`` many
    of ``a``'s, and ``long`` many of ``b``'s if ``a`` is linked to the hub, else
    again ``short`` many.  Members that a set adds come first, since copies of
    one original rarely add the same.  An edited word adds as many as it
    removes, so a copy's first half holds none of those that many copies lack.
    """
    added, missing = F.array_except("grams_node", "grams_hub"), F.array_except("grams_hub", "grams_node")
    short, long = _prefixes(F.size("grams_node"), F.size("differences"), percent, F.size("grams_node") - F.size("grams_hub"))
    known = _with_grams(tried, grams, "node", "hub").withColumn("linked", _similar("grams_node", "grams_hub", percent))
    known = known.withColumn("differences", F.concat(F.sort_array(added), F.sort_array(missing)))
    return known.select("node", "hub", "linked", F.size("grams_node").alias("size"), F.size(added).alias("added"),
                        F.size(missing).alias("missing"), short.alias("short"),
                        F.slice("differences", F.lit(1), long).alias("differences"))


def _near_by_sketch(pairs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without those whose sizes or sketches differ by more than similar sets do."""
    for end in ("a", "b"):
        pairs = pairs.join(candidates.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"), F.col("sketch").alias(f"sketch_{end}")), end)
    bits = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    apart = F.greatest(bits, F.abs(F.col("size_a") - F.col("size_b")))
    return pairs.filter((100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _pairs_of_few(buckets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets in ``buckets`` (key, node, root) of at most ``FEW`` sets that aren't connected yet."""
    met = buckets.groupBy("key").agg(F.collect_list(F.struct("node", "root")).alias("met"))
    others = F.filter("met", lambda y: (y["node"] > F.col("x.node")) & (y["root"] != F.col("x.root")))
    return (met.select("met", F.explode("met").alias("x")).select("x", F.explode(others).alias("y"))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def _pairs_by_difference(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that met in a bucket, aren't connected yet and share an early difference from its hub.

    At the first difference that two sets share, what each has before it is its
    own.  Pairs that differ too much by that alone are not made.
    """
    counts = ["size", "differ", "rest", "later"]
    is_added = F.col("at") < F.col("added")
    entries = stage(placed.select("node", "hub", "linked", "root", "size", "added", "missing", "short", F.posexplode("differences").alias("at", "gram"))
                    .select("node", "hub", "linked", "root", "gram", "size", (F.col("added") + F.col("missing")).alias("differ"),
                            # Of its kind, added or missing, from this one on; and of the kind that follows.
                            (F.when(is_added, F.col("added")).otherwise(F.col("added") + F.col("missing")) - F.col("at")).alias("rest"),
                            F.when(is_added, F.col("missing")).otherwise(0).alias("later"),
                            (F.col("at") < F.col("short")).alias("early")), "difference-entries")
    probes = entries.filter("early").select("hub", "gram", *[F.col(c).alias(f"{c}_a") for c in ("node", "linked", "root", *counts)])
    meet = (~F.col("linked") & (F.col("root") != F.col("root_a"))
            & (F.col("linked_a") | (F.col("early") & (F.col("node_a") < F.col("node")))))
    shared = F.least("rest", "rest_a") + F.least("later", "later_a")  # at most
    apart = F.col("differ") + F.col("differ_a") - 2 * shared
    meet &= (100 + percent) * apart <= (100 - percent) * (F.col("size") + F.col("size_a"))
    pairs = stage(entries.join(probes, ["hub", "gram"]).filter(meet).select(F.col("node_a").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
    discard(entries)
    return pairs


class Connected(NamedTuple):
    classes: DataFrame  # (id, row, row_hash, size, band, node) of each row; rows of equal sets share a node
    roots: DataFrame  # (node, root) of the nodes with links
    sets_of: Callable[[DataFrame], DataFrame]  # the whole sets of such nodes


def _connected(docs: DataFrame, n: int, percent: int, id_col: str, text: str, documents: int | None) -> Connected:
    """Connects all similar sets by a few of their links: those already connected are not compared again."""
    documents = documents or docs.count()
    plan = bands(percent, documents)
    sets = stage(_fingerprints(docs, id_col, text, n, percent, documents), "ngram-sets")
    # Equal sets are one node from here on, however many documents share one.
    nodes = stage(sets.filter("size > 0").groupBy("first", "second").agg(F.min("row").alias("node")), "set-nodes")
    classes = stage(sets.select("id", "row", "row_hash", "size", "first", "second", "band")
                    .join(nodes, ["first", "second"], "left").drop("first", "second"), "set-classes")
    discard(nodes)
    buckets = _buckets(sets, classes, plan)
    wanted = stage(buckets.select("node").distinct().join(sets.select(F.col("row").alias("node"), "id", "row_hash", "size", "sketch"), "node"), "candidates")
    discard(sets)
    sets_of = lambda nodes: _grams_of(docs, wanted.select("node", "id", "row_hash").join(nodes, "node"), n, id_col, text)
    similar = lambda pairs, grams: _with_grams(pairs, grams, "a", "b").filter(_similar("grams_a", "grams_b", percent)).select("a", "b")

    def links_among(pairs: DataFrame) -> DataFrame:
        near = stage(_near_by_sketch(pairs, wanted, percent), "near-pairs")
        return reduce(DataFrame.unionAll, _in_slices(near, ("a", "b"), sets_of, similar, "links"))

    # First each set against one other: of the likely originals in its buckets, the one it meets most often.
    scores = buckets.groupBy("node").agg(F.sum("n").alias("score"))
    hubs = stage(buckets.select("key", "node").join(scores, "node").groupBy("key").agg(
        F.max(F.struct("score", "node"))["node"].alias("hub")), "hubs")
    met = buckets.join(hubs, "key").filter("node <> hub").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("times"))
    links = links_among(met.groupBy("node").agg(F.max(F.struct("times", "hub"))["hub"].alias("b")).withColumnRenamed("node", "a"))
    roots = stage(connected(links), "roots")

    # Then only buckets that hold sets of several groups can connect any more.
    placed = stage(buckets.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root")), "placed")
    discard(buckets)
    several = stage(placed.groupBy("key").agg(F.count(F.lit(1)).alias("sets"), F.min("root").alias("least"), F.max("root").alias("most"))
                    .filter("least < most").select("key", "sets"), "open-buckets")
    split = placed.join(several, "key")
    # Against an edited hub, all others differ in the same members.  What the hub itself is linked to is likelier
    # the original, and buckets with one original then share a hub.
    originals = hubs.join(links.select(F.col("a").alias("hub"), F.col("b").alias("original")), "hub", "left").select(
        "key", F.coalesce("original", "hub").alias("hub"))
    links = links.unionAll(links_among(_pairs_of_few(split.filter(F.col("sets") <= FEW))))
    tried = stage(split.filter(F.col("sets") > FEW).join(originals, "key").filter("node <> hub").select("node", "hub").distinct(), "pairs")
    if not tried.isEmpty():
        links = links.unionAll(_links_by_difference(tried, roots, links, sets_of, links_among, percent))
    discard(hubs, placed, several, tried, roots)
    return Connected(classes, stage(connected(links), "components"), sets_of)


def _links_by_difference(tried: DataFrame, roots: DataFrame, links: DataFrame, sets_of: Callable[[DataFrame], DataFrame],
                         links_among: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links that connect what ``links`` leave apart in large buckets, found by what tells their sets from the hub."""
    parts = _in_slices(tried, ("node", "hub"), sets_of, lambda pairs, grams: _differences(pairs, grams, percent), "differences")
    compared = reduce(DataFrame.unionAll, parts)
    # One link between two groups is enough, however many of their sets are linked.
    ends = compared.filter("linked").select("node", "hub")
    for end in ("node", "hub"):
        known = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        ends = ends.join(known, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
    joined = stage(ends.filter("root_node <> root_hub").select(F.col("root_node").alias("a"), F.col("root_hub").alias("b")).distinct(), "links")
    roots = connected(links.unionAll(joined))
    placed = stage(compared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    discard(*parts)
    several = stage(placed.groupBy("hub").agg(F.min("root").alias("least"), F.max("root").alias("most"))
                    .filter("least < most").select("hub"), "open-hubs")
    met = [_pairs_by_difference(placed.join(several, "hub").filter(_slice_of("hub") == number), percent) for number in range(SLICES)]
    rest = stage(reduce(DataFrame.unionAll, met).distinct(), "pairs")
    discard(placed, several, *met)
    return joined.unionAll(links_among(rest))


def similar_sets(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``a`` (rows) and ``b`` (columns) are similar, by products of their membership in parts of the universe."""
    sizes = np.array([len(x) for x in a + b])
    _, grams, counts = np.unique(np.concatenate(a + b), return_inverse=True, return_counts=True)
    owners, repeated = np.repeat(np.arange(len(sizes)), sizes), counts[grams] > 1
    grams, owners = (np.cumsum(counts > 1) - 1)[grams[repeated]], owners[repeated]
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    common, width = np.zeros((len(a), len(b)), np.int64), 4096
    for start in range(0, int(grams[-1]) + 1 if len(grams) else 0, width):
        part = slice(*np.searchsorted(grams, [start, start + width]))
        held = np.zeros((len(sizes), width), np.float32)
        held[owners[part], grams[part] - start] = 1
        common += (held[:len(a)] @ held[len(a):].T).astype(np.int64)
    return 100 * common >= percent * (sizes[:len(a), None] + sizes[None, len(a):] - common)


def _within_groups(found: Connected, percent: int, weights: DataFrame | None = None) -> DataFrame:
    """All links between nodes: each pair (a, b) with a < b or, with ``weights`` (node, n), only their sum (node, n) over a node's links.

    Every link lies within a connected group.  Groups are cut into blocks, and
    a task compares two blocks, so the pairs themselves are only made on demand.
    """
    counting = weights is not None
    grams = stage(found.sets_of(found.roots.select("node")), "connected-sets")
    sets = grams.join(found.roots, "node")
    sets = sets.join(weights, "node") if counting else sets.withColumn("n", F.lit(1).cast("long"))
    totals = grams.select("node", F.size("grams").alias("size")).join(found.roots, "node").groupBy("root").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_GRAMS)).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = (sets.join(totals, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).select("*", other)
             .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "n", "grams"))

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        nodes, n, places = (block.column(c).to_numpy() for c in ("node", "n", "block"))
        held = [x.values.to_numpy() for x in block.column("grams")]
        low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
        a, b = np.flatnonzero(places == low), np.flatnonzero(places == high)
        links = similar_sets([held[i] for i in a], [held[i] for i in b], percent) if len(a) and len(b) else np.zeros((len(a), len(b)), bool)
        if low == high:
            links &= ~np.eye(len(a), dtype=bool)
        if counting:
            ends, sums = [nodes[a]], [links @ n[b]]
            if low != high:
                ends, sums = [*ends, nodes[b]], [*sums, n[a] @ links]
            return pa.table({"node": np.concatenate(ends), "n": np.concatenate(sums)})
        i, j = np.nonzero(np.triu(links) if low == high else links)
        ends = nodes[a][i], nodes[b][j]
        return pa.table({"a": np.minimum(*ends), "b": np.maximum(*ends)})

    links = dealt.groupBy("root", "low", "high").applyInArrow(compare, "node bigint, n bigint" if counting else "a bigint, b bigint")
    links = stage(links.groupBy("node").agg(F.sum("n").alias("n")) if counting else links, "all-links")
    discard(grams)
    return links


def _components(found: Connected) -> DataFrame:
    """(id, size, node, component_id) of each row."""
    member = found.classes.join(found.roots, "node", "left").withColumn("root", F.coalesce("root", "node", "row"))
    member = stage(member.select("id", "size", "node", "root"), "members")
    discard(found.classes, found.roots)
    least = stage(member.groupBy("root").agg(F.min("id").alias("component_id")), "component-ids")
    return member.join(least, "root").drop("root")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text",
                   documents: int | None = None) -> DataFrame:
    """For each row its id, ``n_shingles`` and ``component_id``.

    Documents link when their sets of ``n``-word sequences have a Jaccard
    similarity of ``percent`` % or more; ``component_id`` is the smallest id
    that links reach, the document's own included.  Every link counts, yet
    only those that can join two components are computed.  Texts without
    words link with nothing; null ids are never the smallest.  ``documents``
    is the number that the cost model plans for, by default that of ``docs``.
    """
    found = _connected(docs, n, percent, id_col, text, documents)
    return _components(found).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def similar_pairs(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text",
                  documents: int | None = None) -> tuple[DataFrame, DataFrame]:
    """All links of ``similar_groups``, without a pair for each copy: members and links.

    Members have a row for each of ``docs``: id, ``n_shingles``,
    ``component_id`` and ``node``, which rows of equal sets share and which is
    null without words.  Links (a, b), with a < b, are all pairs of similar nodes.
    """
    found = _connected(docs, n, percent, id_col, text, documents)
    links = _within_groups(found, percent)
    return _components(found).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", "node"), links


def _node_sizes(members: DataFrame) -> DataFrame:
    return stage(members.filter("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("n")), "node-sizes")


def _with_counts(members: DataFrame, sizes: DataFrame, others: DataFrame) -> DataFrame:
    counts = others.unionByName(sizes.withColumn("n", F.col("n") - 1)).groupBy("node").agg(F.sum("n").alias("n_links"))
    return members.join(stage(counts, "link-counts"), "node", "left").withColumn("n_links", F.coalesce("n_links", F.lit(0)))


def with_link_counts(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with ``n_links``: how many other rows each is similar to, those of its own node included."""
    sizes = _node_sizes(members)
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_counts(members, sizes, ends.join(sizes, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "n"))


def similar_counts(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text",
                   documents: int | None = None) -> DataFrame:
    """``similar_groups`` with ``node`` and ``n_links``, counted where sets are compared: no row is made for a pair."""
    found = _connected(docs, n, percent, id_col, text, documents)
    sizes = _node_sizes(found.classes)
    counts = _within_groups(found, percent, sizes)
    members = _components(found).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", "node")
    return _with_counts(members, sizes, counts)


def drop_similar(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of similar texts: that with the smallest id, however the table is stored."""
    keyed = docs.select(row_key(docs, id_col).alias("__key"), F.col(text).alias("text"))
    kept = finished(lambda: similar_groups(keyed, n, percent, "__key", "text").filter("component_id = __key").select("__key").distinct(),
                    "kept-dissimilar")
    return rows_with(docs, kept, id_col).drop("__key")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word sequences are similar by 90 % or more, and each one's number of links."""
    return similar_counts(read_table(spark, data_dir, "documents"), n=3, percent=90).select("doc_id", "n_shingles", "component_id", "n_links")
