"""Byte-pair encoding of whole texts, and decoding of the ids.

A word's parts lie in one contiguous list beside a list of the merge ranks of
adjacent parts.  Each step scans the ranks for the minimum, deletes that
boundary and refreshes the two neighbouring ranks.  For short words this beats
linked structures; words of more than ``SHORT`` bytes take a heap instead, so a
text without any white space doesn't cost quadratic time.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brickyard.sources.tables import read_table

SHORT = 128
NO_MERGE = 1 << 60
ROWS = 256  # of a batch that are worked on at a time
# Entries that a worker remembers; the memo starts anew beyond them, so memory stays bounded.
REMEMBERED_WORDS = 200_000
REMEMBERED_LENGTH = 64
# Below it, characters are composed already, and Python lower-cases them as the library does.
FIRST_MODIFIER = "\u02b0"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)}
    letters, spare = [], 256
    for byte in range(256):
        letters.append(chr(byte if byte in plain else spare))
        spare += byte not in plain
    return letters


class Memo(dict):
    """Remembers a function of short strings, up to a number of entries."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[key] = value
        return value


class WordBpe:
    """A byte-level BPE vocabulary whose words end in a suffix, read from a ``tokenizers`` JSON file.

    Supports files that compose characters (NFC), lower-case, collapse white
    space and then split by a pattern; others raise ``ValueError``.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        steps = [s["type"] for s in (parts.get("normalizer") or {}).get("normalizers", [])]
        split = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        if steps != ["NFC", "Replace", "Lowercase"] or split.get("type") != "Split" or not model["end_of_word_suffix"]:
            raise ValueError("only lower-casing vocabularies with a word-end suffix and a split pattern are supported")
        vocabulary = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        letters = byte_letters()
        self.inner = [vocabulary[c] for c in letters]
        self.last = [vocabulary[c + model["end_of_word_suffix"]] for c in letters]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(split["pattern"]["Regex"])
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.byte_of = {c: i for i, c in enumerate(letters)}
        self.space = regex.compile(r"\s+")
        self.of_piece = Memo(self.encode_piece)
        self.of_word = Memo(self.encode_word)

    def encode_piece(self, data: bytes) -> bytes:
        """Ids of one piece, packed as 32-bit integers."""
        parts = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        return array("i", (self.merge_short if len(parts) <= SHORT else self.merge_long)(parts)).tobytes()

    def merge_short(self, parts: list[int]) -> list[int]:
        rank = self.rank.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_MERGE:
            i = ranks.index(least)
            parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_MERGE)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, from a heap of (rank, position)."""
        n = len(parts)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.rank.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j < 0 or self.rank.get((parts[i], parts[j])) != r:
                continue  # one of the two was merged meanwhile
            parts[i], parts[j] = self.merged[r], None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0 and (r := self.rank.get((parts[left], parts[after[left]]))) is not None:
                    heapq.heappush(heap, (r, left))
        return [p for p in parts if p is not None]

    def encode_word(self, word: str) -> bytes:
        """Ids of a run without white space; beyond Latin, the library's Unicode tables compose, lower-case and split."""
        if word and max(word) < FIRST_MODIFIER:
            pieces = [p.encode() for p in self.pieces.findall(word.lower())]
        else:
            found = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))
            pieces = [bytes(map(self.byte_of.__getitem__, p)) for p, _ in found]
        return b"".join(map(self.of_piece.__getitem__, pieces))

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        if text.isascii():
            text = text.lower()
        # str.split also splits at the four separators \x1c-\x1f, which aren't white space here.
        words = self.space.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return b"".join(map(self.of_word.__getitem__, words))

    def encode(self, text: str) -> bytes:
        if self.specials is None or "<" not in text:
            return self.encode_plain(text)
        return b"".join(array("i", [self.special[part]]).tobytes() if part in self.special else self.encode_plain(part)
                        for part in self.specials.split(text))


def token_names(definition: str) -> np.ndarray:
    """The text of each token by its id."""
    parts = json.loads(definition)
    ids = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
    names = np.full(max(ids.values()) + 1, "", object)
    names[list(ids.values())] = list(ids)
    return names


_LOADED: dict = {}


def _loaded(kind, definition):
    """``kind`` made from a broadcast definition, once in each worker."""
    key = kind, definition.value[0]
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = kind(definition.value[1])
    return _LOADED[key]


def _definition(spark: SparkSession, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as f:
        text = f.read()
    return spark.sparkContext.broadcast((hash(text), text))  # a vocabulary file: a few MB whatever the data


def _with_column(docs: DataFrame, source: str, target: str, kind: str, function: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with ``function`` of the column ``source`` in ``target``, a few rows at a time to save memory."""
    kept = [c for c in docs.columns if c != target]
    schema = docs.select(*kept).withColumn(target, F.lit(None).cast(kind)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays([*map(rows.column, kept), function(rows.column(source))], [*kept, target])

    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of the whole ``text`` in the array column ``ids``.

    ``tokenizer`` is the path of the vocabulary file on the driver.  A null or
    empty text has no tokens.  Every other column stays; an existing column
    named ``ids`` is replaced, be it ``text`` itself.
    """
    definition = _definition(docs.sparkSession, tokenizer)

    def encoded(texts: pa.Array) -> pa.Array:
        bpe = _loaded(WordBpe, definition)
        packed = [bpe.encode(t.as_py() or "") for t in texts]
        flat = b"".join(packed)
        values = pa.Array.from_buffers(pa.int32(), len(flat) // 4, [None, pa.py_buffer(flat)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, packed)]) // 4, pa.int32()), values)

    return _with_column(docs, text, ids, "array<int>", encoded)


def decode(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the tokens that ``ids`` stand for, joined by spaces, in ``text``; null ids give an empty text."""
    definition = _definition(docs.sparkSession, tokenizer)

    def decoded(lists: pa.Array) -> pa.Array:
        names = _loaded(token_names, definition)
        tokens = names[lists.flatten().to_numpy(zero_copy_only=False)]  # null lists have none
        ends = np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        return pa.array([" ".join(tokens[a:b]) for a, b in zip([0, *ends[:-1]], ends)], pa.string())

    return _with_column(docs, ids, text, "string", decoded)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them.

    The vocabulary is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = read_table(spark, data_dir, "documents").select("doc_id", F.col("text").alias("token_ids"))
    docs = encode(texts, tokenizer, text="token_ids")
    return decode(docs, tokenizer).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
