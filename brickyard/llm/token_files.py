"""Token ids in training order, as binary files of fixed-length sequences.

Documents are packed into sequences of equal length.  A keyed permutation of
the sequence numbers gives each one its slot in the training order, without a
shuffle buffer or a stored order.  Slots lie in shards of equal stride, so a
reader that stopped at slot ``n`` goes on at a file and byte it can compute.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.llm.common import stage
from brickyard.session import scratch_path
from brickyard.sources.tables import read_table

LENGTH = 4096  # tokens in a sequence
PER_SHARD = 2048  # sequences in a file: 16 MB
ROUNDS = 4
# How byte-level rank files split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 to ``size`` - 1 puts each of ``numbers``.

    A Feistel network permutes the next larger power of four; numbers that
    leave the range go through it again until they are back.
    """
    half = max(1, ((max(size, 2) - 1).bit_length() + 1) // 2)
    mask, low = np.uint64((1 << half) - 1), np.uint64(half)
    out = numbers.astype(np.uint64)
    away = np.arange(len(out))
    while len(away):
        x = out[away]
        left, right = x >> low, x & mask
        for r in range(ROUNDS):
            mixed = (right + np.uint64((key * 2 + 1) * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03 & (1 << 64) - 1))
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & mask)
        out[away] = left << low | right
        away = away[out[away] >= size]
    return out.astype(np.int64)


def packed(docs: DataFrame, encoder: Callable[[], Callable[[str], bytes]], end: int, length: int = LENGTH) -> DataFrame:
    """The texts of ``docs`` (one column) as sequences of ``length`` tokens: task, number, compressed tokens.

    ``encoder`` makes, in each task, the function from a text to its ids as
    16-bit integers; ``end`` follows each text
    and fills the last sequence of a task.  Null and empty texts give nothing.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        task, number, rest, stride = TaskContext.get().partitionId(), 0, bytearray(), 2 * length
        stop, compress = array("H", [end]).tobytes(), zstandard.ZstdCompressor(3).compress

        def cut(data: bytearray) -> pa.RecordBatch:
            nonlocal number
            n = len(data) // stride
            number += n
            return pa.RecordBatch.from_pydict({
                "task": pa.array([task] * n, pa.int32()), "number": pa.array(range(number - n, number), pa.int64()),
                "tokens": pa.array([compress(bytes(data[i * stride:(i + 1) * stride])) for i in range(n)], pa.binary())})

        for batch in batches:
            for text in batch.column(0):
                if ids := encode(text.as_py() or ""):
                    rest += ids + stop
                if len(rest) >= 64 * stride:
                    yield cut(rest)
                    del rest[:len(rest) // stride * stride]
        rest += stop * (-len(rest) // 2 % length)
        yield cut(rest)

    return docs.mapInArrow(pack, "task int, number bigint, tokens binary")


def write_training_order(sequences: DataFrame, path: str, key: int, per_shard: int = PER_SHARD) -> DataFrame:
    """Write ``sequences`` (task, number, compressed tokens) to ``path`` in a keyed random order.

    Slot ``n`` lies in file ``n // per_shard``.  Returns the index of what was
    written: slot, shard, byte offset and CRC-32 of each sequence.  Files
    appear under their name when complete, so a task that runs again does no
    harm.  Tokens must be of equal length.
    """
    sequences = stage(sequences, "sequences")
    counts = sequences.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy().orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stage(counts.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), "n"), "task-offsets")
    size = firsts.agg(F.sum("n")).first()[0] or 0

    def slots(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), size, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
        store.create_dir(folder, recursive=True)
        expand = zstandard.ZstdDecompressor().decompress
        attempt, shard, out, name = TaskContext.get().taskAttemptId(), None, None, ""

        def close() -> None:
            if out:
                out.close()
                store.move(f"{folder}/.{name}.{attempt}", f"{folder}/{name}")

        for batch in batches:
            slot = batch.column("slot").to_pylist()
            sums = []
            for at, tokens in zip(slot, batch.column("tokens")):
                data = expand(tokens.as_py())
                if at // per_shard != shard:
                    close()
                    shard = at // per_shard
                    name = f"shard-{shard:06d}.bin"
                    out = store.open_output_stream(f"{folder}/.{name}.{attempt}")
                out.write(data)
                sums.append((at, shard, at % per_shard * len(data), zlib.crc32(data)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*sums) if sums else [[]] * 4, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                ["slot", "shard", "offset", "crc32"])
        close()

    number = F.col("number") + F.col("first")
    placed = sequences.join(firsts, "task").select(F.arrow_udf(slots, "bigint")(number).alias("slot"), "tokens")
    placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard))
    dealt = placed.repartition("shard").sortWithinPartitions("slot").select("slot", "tokens")
    return stage(dealt.mapInArrow(write, "slot bigint, shard int, offset bigint, crc32 bigint"), "sequence-index")


def read_from(path: str, slot: int, length: int = LENGTH, per_shard: int = PER_SHARD) -> Iterator[np.ndarray]:
    """Sequences from ``slot`` on in training order: what a trainer reads after a stop."""
    store, folder = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    while store.get_file_info(name := f"{folder}/shard-{slot // per_shard:06d}.bin").type == fs.FileType.File:
        with store.open_input_file(name) as f:
            f.seek(slot % per_shard * 2 * length)
            while data := f.read(2 * length):
                yield np.frombuffer(data, np.uint16)
                slot += 1
        if slot % per_shard:
            return


def rank_encoder(ranks: str, pattern: str = PATTERN) -> Callable[[str], bytes]:
    """An encoder to 16-bit ids from the content of a rank file (a token in base 64 and its id on each line)."""
    pairs = (line.split() for line in ranks.splitlines())
    encoding = tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                                 mergeable_ranks={base64.b64decode(token): int(i) for token, i in pairs})
    return lambda text: array("H", encoding.encode_ordinary(text)).tobytes()


def training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents in training order, and return the index of the files.

    The ids are those of ``byte_bpe_multi_50k.tiktoken`` in the folder that
    TOKENIZER_DIR names; 50256 ends a document.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as f:
        ranks = spark.sparkContext.broadcast(f.read())  # under 1 MB whatever the data
    docs = read_table(spark, data_dir, "documents").select("text")
    sequences = packed(docs, lambda: rank_encoder(ranks.value), end=50256)
    return write_training_order(sequences, scratch_path(spark, "training-files"), key=17)
