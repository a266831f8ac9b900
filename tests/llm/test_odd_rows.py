"""Every corpus operator and pipeline stage on nulls, empty and long texts, repeated rows and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadcast.llm import decontaminate, fuzzy_lines, hilbert, line_frequency, mixing, personal_data, repeated_units
from loadcast.llm import secret_scan, simhash, wrappers

WORDS = "alpha bravo delta echo golf hotel india kilo lima mike november oscar papa quebec romeo sierra".split()
PROSE = " ".join(WORDS[i * 7 % 16] + str(i) for i in range(80))
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, copy string, shard string, row string, "
          "hash string, removed string, n string, fingerprint string, passages string, rate string")
EXTRA = ("x",) * 9


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        (1, PROSE, "en", "a", 5), (1, PROSE, "en", "a", 5), (2, None, None, None, None), (None, PROSE + " end", "en", None, 3),
        (3, "", "en", "a", 0), (4, " \n\t\n ", None, "b", 5), (5, PROSE + "\n" + "word " * 40_000, "de", "b", 200_000),
        (6, "x" * 150_000, "fr", "b", 150_000), (7, "日本語の文章です。" * 50, "ja", "c", 450), (None, None, None, None, None),
    ]
    return spark.createDataFrame([r + EXTRA for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    items = [(1, "one question that is long enough to be found"), (2, None), (3, ""), (None, "a passage without an id, long enough")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


OPERATORS = {
    "quality": lambda spark, docs: line_frequency.quality_verdicts(docs),
    "mixing": lambda spark, docs: mixing.mix_sources(docs, mixing.repetition_rates(docs)),
    "secrets": secret_scan.find_secrets,
    "simhash": lambda spark, docs: simhash.simhash_groups(docs),
    "personal data": lambda spark, docs: personal_data.find_personal_data(docs),
    "leaks": lambda spark, docs: decontaminate.benchmark_matches(docs, docs.select(F.lit(1).alias("item_id"), F.lit(PROSE).alias("text"))),
    "pages": lambda spark, docs: wrappers.extract_main_text(docs.select(
        F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"), "n")),
    "lines": lambda spark, docs: fuzzy_lines.repeated_lines(docs),
    "shards": lambda spark, docs: hilbert.shard_documents(docs, 4),
    "passages": lambda spark, docs: repeated_units.without_passages(docs, repeated_units.repeated_passages(docs)),
}
ONE_PER_ROW = {"quality", "secrets", "simhash", "personal data", "pages", "shards", "passages"}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_takes_odd_and_empty_tables(spark, odd, name):
    found = OPERATORS[name](spark, odd).collect()
    assert len(found) == odd.count() if name in ONE_PER_ROW else found is not None
    assert OPERATORS[name](spark, odd.limit(0)).collect() == []


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_and_empty_tables(spark, odd, tables, name, stage):
    out = stage(spark, odd, tables)
    if name != "sharding":
        assert out.columns == odd.columns
    assert out.count() == odd.count() if name == "sharding" else out.count() >= 0
    assert stage(spark, odd.limit(0), tables).count() == 0


def test_repeated_rows_stay_together(spark, odd):
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.simhash_groups(odd).collect()}
    assert (1, 1) in groups and (2, 2) in groups and (3, 2) in groups and (4, 2) in groups
    kept = simhash.keep_one_per_group(odd, simhash.simhash_groups(odd))
    assert sorted(r["doc_id"] for r in kept.where("doc_id < 5").collect()) == [1, 2]
