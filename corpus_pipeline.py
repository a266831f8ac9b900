"""Turn the raw documents into training shards: filter, deduplicate, decontaminate, mix, shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.llm import decontaminate, hilbert, line_frequency, mixing, simhash
from loadcast.llm.common import stored
from loadcast.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and template lines from the others."""
    return line_frequency.apply_verdicts(docs, line_frequency.quality_verdicts(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.keep_one_per_group(docs, simhash.simhash_groups(docs, shingle_words=3, max_bits=2))


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.without_leaks(docs, read_table(spark, root, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that each source's share follows the root of its size, in random order."""
    return mixing.mix_sources(docs, mixing.repetition_rates(docs), copy_as=None)


def sharding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the corpus into 40 shards along the Hilbert curve of source, language and size."""
    return hilbert.in_files(hilbert.shard_documents(docs, 40), 40)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixture", mixture),
    ("sharding", sharding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``, each written as Parquet before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
