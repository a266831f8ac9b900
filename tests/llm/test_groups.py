"""Deduplication, mixing, sharding and page text against brute force and exact laws."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import xxhash
import pytest
from pyspark.sql import functions as F

from loadcast.llm import fuzzy_lines, hilbert, mixing, repeated_units, simhash, wrappers
from loadcast.llm.components import connected_components


def classes(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    edges += [(rng.randrange(300, 340), rng.randrange(300, 340)) for _ in range(25)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: r for n, r in classes(edges, {n for e in edges for n in e}).items() if n in linked}


def test_fingerprint_by_definition():
    for text in ("", "One", "The cat  sat\non the mat the CAT sat on", "é " * 700 + "x y z"):
        words = text.encode().lower().split()
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_within_the_radius_are_linked(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(30)} | {0, 2 ** 64 - 1}
    for p in list(prints):
        for _ in range(4):
            for _ in range(rng.randint(1, 3)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    signed = [p - 2 ** 64 if p >= 2 ** 63 else p for p in prints]
    edges = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2).collect()
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    assert classes([tuple(e) for e in edges], signed) == classes(near, signed)


def test_similar_lines_keep_one_per_class(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8)))
    docs = []
    for i in range(40):
        words = [word() for _ in range(40)]
        changed = [w if k != 7 else word() for k, w in enumerate(words)]
        docs += [(i, " ".join(words) + "\nshort"), (100 + i, "own " + " ".join(word() for _ in range(20)) + "\n" + " ".join(changed).title())]
    got = fuzzy_lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {(r["doc_id"], r["pos"]) for r in got}
    truth = {(100 + i, 1) for i in range(40)}
    assert found <= truth and len(found) >= 0.95 * len(truth)


def line_repeats(spark, lines):
    """What is found among one-line documents, and what comparing all pairs of character shingle sets finds."""
    sets = [{line[k:k + 5] for k in range(len(line) - 4)} for line in (" ".join(x.lower().split()) for x in lines)]
    alike = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 5 * len(a & b) >= 4 * len(a | b)]
    got = fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    return {r["doc_id"] for r in got}, {i for i, root in classes(alike, range(len(lines))).items() if i != root}


def test_similar_lines_are_found_in_large_groups(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    form = "please fill in the form for the yearly count of meters and send it to "
    lines = []
    for _ in range(250):
        field = text(26)
        lines += [form + field, form + field[:9] + text(1) + field[10:], form + field[:-1] + text(1)]
    rng.shuffle(lines)
    found, truth = line_repeats(spark, lines)
    assert len(truth) >= 490 and found <= truth and len(found) >= 0.98 * len(truth)


def test_lines_with_a_changed_letter_or_doubled_spaces_are_similar(spark):
    rng = random.Random(9)
    lines = []
    for _ in range(100):
        words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(10)]
        lines += [" ".join(words), "  ".join(words), " ".join([*words[:5], "z" + words[5][1:], *words[6:]])]
    found, truth = line_repeats(spark, lines)
    assert len(truth) == 200 and found <= truth and len(found) >= 0.98 * len(truth)


def test_lines_are_compared_only_if_their_sketches_agree(spark):
    """Unlike lines may share a band by chance; comparing them would only cost space and time."""
    rng = random.Random(10)
    text = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    lines = [text(300) for _ in range(60)]
    pairs = [(2 * i, line) for i, line in enumerate(lines)] + [(2 * i + 1, line[:150] + "#" + line[151:]) for i, line in enumerate(lines)]
    keys = fuzzy_lines.band_keys(fuzzy_lines.signatures(spark.createDataFrame(pairs + [(-1, "=" * 5000)], "line_id long, line string")))
    by_line = defaultdict(list)
    for r in keys.collect():
        by_line[r["line_id"]].append(r["sketch"])
    assert len(by_line) == 121 and {len(s) for s in by_line.values()} == {len(fuzzy_lines.BANDS)}
    rows = [(a, by_line[a][band], b, by_line[b][band]) for a in range(120) for b in range(a) for band in (0, 5)]
    kept = fuzzy_lines.ordered_pairs(spark.createDataFrame(rows, "x long, sketch_x long, y long, sketch_y long")).collect()
    assert {tuple(r) for r in kept} == {(2 * i + 1, 2 * i) for i in range(60)}


def test_poisson_counts_follow_the_distribution(spark):
    for mean in (0.3, 2.5, 150.0):
        part = mean / math.ceil(mean / mixing.PART_MEAN)
        df = spark.range(4000).select(mixing.inverse_poisson(mixing.hashed_uniform(1, F.col("id")), F.lit(part)).alias("n"))
        got = df.agg(F.avg("n"), F.var_pop("n")).first()
        assert abs(got[0] - part) < 5 * math.sqrt(part / 4000) and abs(got[1] / part - 1) < 0.15
    us = [0.0, 0.2, 0.6, 0.99, 1 - 2 ** -53]
    got = spark.createDataFrame([(u,) for u in us], "u double").select("u", mixing.inverse_poisson(F.col("u"), F.lit(1.5)).alias("n")).collect()
    for r in got[:4]:
        below, k, p = math.exp(-1.5), 0, math.exp(-1.5)
        while below <= r["u"]:
            k += 1
            p *= 1.5 / k
            below += p
        assert r["n"] == k


def test_mix_reaches_the_target_weights(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"),
                                    F.when(F.col("id") < 2700, "big").otherwise("small").alias("source"))
    mixed = mixing.mix_sources(docs, mixing.repetition_rates(docs, {"big": 1, "small": 1}))
    counts = Counter(r["source"] for r in mixed.collect())
    assert abs(counts["big"] - 1500) < 200 and abs(counts["small"] - 1500) < 200
    assert mixed.groupBy("doc_id", "copy").count().where("count > 1").count() == 0


def test_hilbert_curve_visits_every_cell_in_steps_of_one(spark):
    axes = [F.expr(f"cast((id div {8 ** k}) % 8 as int)").alias(f"x{k}") for k in range(3)]
    cells = spark.range(512).select(*axes).withColumn("at", hilbert.hilbert_index([F.col(f"x{k}") for k in range(3)], 3))
    path = [tuple(r)[:3] for r in cells.orderBy("at").collect()]
    assert [r["at"] for r in cells.orderBy("at").collect()] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_equal_runs(spark, monkeypatch):
    monkeypatch.setattr(hilbert, "GROUP_ROWS", 50)
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.expr("case when id < 600 then 'hot' else 's' || id % 9 end").alias("source"),
                                    F.lit("en").alias("lang"), (F.col("id") % 7 * 300).alias("n_chars"))
    slots = defaultdict(list)
    sources = defaultdict(set)
    for r in hilbert.shard_documents(docs, 10).collect():
        slots[r["shard"]].append(r["slot"])
        sources[r["source_bin"]].add(r["shard"])
    assert sorted(slots) == list(range(10)) and {len(s) for s in slots.values()} == {100, 101}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, sources.values())) < 0.6 * 10 * len(sources), "a filter on the source skips shards"


def test_repeated_passages_go_but_for_the_first(spark):
    passage = " ".join(f"Repeated{i} here goes" for i in range(12)) + "."
    texts = [f"first text with {passage} and its end", f"Second one\n{passage.replace(" here", "  HERE").replace("HERE", "here")}\nends.", f"third starts {passage} {passage}", "Short note. Short note.", "Short note."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r for r in repeated_units.without_passages(docs, repeated_units.repeated_passages(docs)).collect()}
    assert out[0]["text"] == texts[0] and out[3]["text"] == texts[3] and out[4]["text"] == texts[4]
    assert "Repeated5" not in out[1]["text"] and out[1]["text"].startswith("Second one") and "Repeated5" not in out[2]["text"]
    for i, r in out.items():
        kept, at = "", 0
        for s in r["removed"]:
            kept, at = kept + texts[i][at:s["start"]], s["stop"]
        assert kept + texts[i][at:] == r["text"]


def test_main_text_of_marked_and_unmarked_pages(spark):
    page = lambda i: (f"<html><head><title>t{i}</title></head><body><header>Site</header><div class='side menu'><ul><li>a{i}<li>b</ul></div>"
                      f"<!-- <p>hidden</p> --><article><h1>Head {i} &amp; more</h1><p>Para  one<br>{i}<p>Two</p><div class=ad>Buy {i}</div>"
                      f"<section class='comments'><p>Nice {i}</p></section></article><form>Send</form><footer>End</footer>")
    soup = lambda i: (f"<body><div class='top'>Always here</div><div class='story'><p>Long story number {i} {'told again ' * i}</p><p>Its end {i}</p></div>"
                      "<div class='low'>Always there</div>" + "<div class='extra'>x</div>" * (i % 2))
    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(4)] + [(10 + i, f"https://b.example/{i}", soup(i)) for i in range(1, 5)]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Head 2 & more\nPara one 2\nTwo"
    assert got[13] == "Long story number 3 told again told again told again\nIts end 3"


def test_end_tags_match_at_any_depth():
    deep = "<div>" * 100 + "deep" + "</div>" * 100
    rows = "<table>" + "".join(f"<tr><td>{i}<td><div>cell</div>" for i in range(80)) + "</table>"
    stray = "<table><tr><td>x</div></article></table>"
    for inner in (deep, rows, stray):
        page = f"<body><div class=page><article><p>First</p>{inner}<p>Last</p></article><p>Below</p></div></body>"
        text = wrappers.main_text(page, None).split("\n")
        assert text[0] == "First" and text[-1] == "Last"
    kinds = [kind for kind, _, _ in wrappers.events(rows)]
    depth = [kinds[:i].count("open") - kinds[:i].count("close") for i in range(len(kinds) + 1)]
    assert max(depth) == 4 and depth[-1] == 0


def test_templates_mark_optional_and_repeated_parts():
    a, b = "<main><ul><li>1</ul><table><tr><td>x</table></main>", "<main><ul><li>2<li>3</ul></main>"
    (main,) = wrappers.aligned(wrappers.template(a), wrappers.template(b))
    assert [(n[0], n[1]) for n in main[4]] == [("ul", "1"), ("table", "?")]
    assert main[4][0][4][0][:2] == ["#", "+"]


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><article><p>The text</p></article></body>',
    '<article id="social-housing-in-berlin"><p>The text</p></article>',
    '<div class="sidebar-layout"><nav>menu</nav><main><p>The text</p></main></div><div class="sidebar"><p>links</p></div>',
    '<div class="content with-sidebar"><p>The text</p></div><div class="sidebar"><p>links</p></div>',
    '<article><p>The text</p><div class="share">share</div></article><div class="comments"><article class="comment"><p>first!</p></article></div>',
])
def test_labels_around_the_main_text_do_not_hide_it(page):
    assert wrappers.main_text(page, None) == "The text"
