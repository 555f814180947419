"""From raw documents to token ids: good texts, without repeats, mixed by source.

``STAGES`` lists the stages in order. Each takes (spark, docs, root), where ``root`` is
the folder of source tables, and returns the next documents; the last one returns token
ids. ``run`` stores what each stage returns and starts the next from the stored table,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.llm.line_dedup import dedup_lines
from keepwell.llm.mixing import mix_sources
from keepwell.llm.resampling import keep_like_good
from keepwell.llm.shingle_join import similar_documents
from keepwell.llm.tokenizer import encode_documents
from keepwell.session import scratch_path
from keepwell.sources.tables import read_table, write_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that importance resampling keeps, given those labelled as good."""
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id")
    return keep_like_good(docs, good)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without lines that stand elsewhere already. A document of which nothing is
    left but white space goes. ``n_chars``, if there is such a column, follows the text."""
    removed = "removed_lines"
    lean = dedup_lines(docs.drop(removed))
    lean = lean.where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        lean = lean.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars")))
    return lean.select([F.lit(None).cast(docs.schema[c].dataType).alias(c) if c == removed else c for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike."""
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first.hint("merge"), "doc_id", "left_semi").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them, shuffled within output shards."""
    taken = mix_sources(docs, shards=None).where("copy IS NOT NULL")
    taken = taken.select("doc_id", F.col("shard").alias("_mix_shard"), F.col("position").alias("_mix_position"))
    return docs.join(taken.hint("merge"), "doc_id").repartition("_mix_shard").sortWithinPartitions("_mix_shard", "_mix_position").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids by the vocabulary in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("source mixing", mix_by_source),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under ``root``."""
    base = scratch_path(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, root), f"{base}/stage-{i}")
    return docs
