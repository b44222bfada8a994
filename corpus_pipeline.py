"""Turns raw documents into token ids for training, in five stages.

Each stage takes the session, the documents that the one before kept, and the
folder of the tables.  ``run`` writes what a stage returns to the shared
checkpoint folder and gives the next one a scan of it.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm import bpe, exact_dedup, mixing, quality, similar
from brickyard.llm.common import finished
from brickyard.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose length, symbols, stop words and repetition lie within the quality thresholds.

    Null and empty texts go.  Stop words count only for languages that have a list of them.
    """
    # Judged beside the row itself, whose columns may have the names of measures.  Rejected rows
    # leave by an explode of nothing: Spark would repeat the measures for each use in a filter.
    judged = quality.judge(docs.select(F.struct(*docs.columns).alias("document"), "text", "lang"), lang="lang")
    return judged.select(F.explode(F.when(F.col("kept"), F.array("document"))).alias("document")).select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word sequences are similar by 80 % or more."""
    return similar.drop_similar(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the share of their source; some stay away, others come twice."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, by the vocabulary in the folder that TOKENIZER_DIR names."""
    encoded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near-duplicate dedup", dissimilar_documents),
    ("source mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = finished(partial(function, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
