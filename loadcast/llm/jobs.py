"""The corpus operators as jobs over a folder of tables: ``(spark, root)`` to the operator's whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm import decontaminate, fuzzy_lines, hilbert, impact_search, katz, line_frequency, mixing
from loadcast.llm import personal_data, phrases, repeated_units, secret_scan, simhash, wrappers
from loadcast.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def counted(spans: Column, kind: str) -> Column:
    """How many entries of ``kind`` a comma-joined span list has."""
    return F.size(F.filter(F.split(spans, ","), lambda s: s.startswith(f"{kind}:"))).cast("long")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by its own counts and by the lines it shares with its source's other documents."""
    return line_frequency.quality_verdicts(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_removed_words")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with its sources' shares evened out: each in proportion to the root of its size."""
    docs = documents(spark, root)
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: those of known form counted and digested, and all with their places."""
    found = secret_scan.find_secrets(spark, documents(spark, root))
    return found.select("doc_id", *[counted(F.col("known"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2("known", 256).alias("base_sha256"), "spans")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates it belongs to."""
    return simhash.simhash_groups(documents(spark, root)).select("doc_id", "fingerprint", "component_id")


def personal_data_found(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: the plain forms counted and digested, and all with their places."""
    found = personal_data.find_personal_data(documents(spark, root))
    return found.select("doc_id", *[counted(F.col("known"), k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2("known", 256).alias("base_sha256"), "spans")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    return decontaminate.benchmark_matches(documents(spark, root), read_table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def similar_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines to drop so that one of each class of near-equal lines in the corpus stays."""
    return fuzzy_lines.repeated_lines(documents(spark, root))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot when the corpus is cut into 40 equal runs along the Hilbert curve."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, root).select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return hilbert.shard_documents(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document holds, and where they were."""
    docs = documents(spark, root)
    return repeated_units.without_passages(docs, repeated_units.repeated_passages(docs))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words hold together most, with their exact counts."""
    return phrases.collocations(documents(spark, root))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by weighted common terms."""
    return impact_search.best_matches(documents(spark, root), read_table(spark, root, "benchmark"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a backoff model learnt from six of seven documents."""
    docs = documents(spark, root)
    held_out = F.pmod(F.crc32(docs["doc_id"].cast("string")), F.lit(7)) == 2
    return katz.score_texts(docs.withColumn("_learnt", ~held_out), "_learnt").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
