"""Corpus operators against brute force, exact libraries and awkward rows.

All texts, pages and labels in this file are made up for the tests.
"""

import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnel_kpi.llm import near_duplicates, toxicity
from funnel_kpi.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_benchmark_overlaps,
    word_hashes,
)
from funnel_kpi.llm.fingerprints import build_lexicon, lexicon_fingerprints, likeness
from funnel_kpi.llm.lattice_model import END, Lattice, count_words, fit_pieces, read_pieces, score_texts
from funnel_kpi.llm.licenses import scan_licenses
from funnel_kpi.llm.main_text import extract_main_text, main_text
from funnel_kpi.llm.mixing import mix_documents, mixing_plan
from funnel_kpi.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, shingle_set
from funnel_kpi.llm.sharding import assign_shards, permute
from funnel_kpi.llm.token_counts import TokenCounter, count_tokens
from funnel_kpi.llm.toxicity import score_toxicity, train_toxicity
from funnel_kpi.operators.graph import connected_components
from tests.llm.rows import awkward, documents

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _words(rng, n, pool=4000):
    return [f"word{rng.randrange(pool)}" for _ in range(n)]


# ---------------------------------------------------------------- near duplicates


def _brute_force(texts, size, percent):
    sets = {i: set(shingle_set(t.encode() if t else None, size).tolist()) for i, t in texts}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= percent * (len(sets[i] | sets[j])):
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for base in range(12):
        words = _words(rng, rng.choice([1, 3, 30, 120]))
        for copy in range(rng.choice([1, 2, 9])):
            own = list(words)
            for _ in range(rng.randrange(len(own) // 12 + 1)):
                own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
            texts.append((1000 - len(texts), " ".join(own)))
    texts += [(1, None), (2, ""), (3, "  ")]
    docs = documents(spark, [(i, t, "a") for i, t in texts])
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(spark, docs, 2).collect()}
    assert got == _brute_force(texts, 2, 80)


def test_long_lists_of_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEADER_ROUNDS", 0)
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 2)
    rng = random.Random(9)
    texts = []
    for words in (_words(rng, 80) for _ in range(4)):
        for _ in range(7):
            own = list(words)
            for _ in range(rng.randrange(8)):
                own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
            texts.append((len(texts), " ".join(own)))
    docs = documents(spark, [(i, t, "a") for i, t in texts])
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(spark, docs, 2).collect()}
    assert got == _brute_force(texts, 2, 80)


def test_texts_that_share_only_common_phrases_do_not_meet(spark):
    rng = random.Random(10)
    phrases = [" ".join(_words(rng, 2)) for _ in range(300)]
    texts = [" ".join(rng.sample(phrases, 30)).encode() for _ in range(500)]
    described = near_duplicates._describe(2)(texts)
    nodes = [(i, *(d[c].tolist() for c in ("signature", "bands") if c in d)) for i, d in enumerate(described)]
    columns = "node long, signature array<int>, bands array<long>".split(", ")[: len(nodes[0])]
    posted = near_duplicates._postings(spark, spark.createDataFrame(nodes, ", ".join(columns)))
    assert posted.select("node").distinct().count() < 50


def test_near_duplicates_awkward_rows(spark):
    docs = awkward(spark)
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert sorted(ids, key=str) == sorted([1, 4, 5, 6, 7, 8, 9, 9, 10, None], key=str)
    assert drop_near_duplicates(spark, docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    table = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in connected_components(spark, table).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


# ---------------------------------------------------------------- mixing and sharding


def test_mix_meets_word_targets(spark):
    rng = random.Random(2)
    shares = {"a": 300, "b": 300, "c": 20}  # c is full at three times its words
    rows = [(s, " ".join(_words(rng, rng.randrange(5, 60)))) for s, n in shares.items() for _ in range(n)]
    docs = documents(spark, [(i, t, s) for i, (s, t) in enumerate(rows)])
    plan = mixing_plan(spark, docs, pattern=(1, 1, 4)).collect()
    size = {s: sum(r.size for r in plan if r.source == s) for s in shares}
    total = sum(size.values())
    expected = {"c": 3 * size["c"]} | {s: (total - 3 * size["c"]) / 2 for s in "ab"}
    for s in shares:
        own = [r for r in plan if r.source == s]
        assert own[0].target == pytest.approx(expected[s])
        assert sum(r.size * r.copies for r in own) == pytest.approx(expected[s], rel=0.02)
    assert all(0 <= r.copies <= 3 for r in plan)


def test_mix_awkward_rows(spark):
    docs = awkward(spark)
    mixed = mix_documents(spark, docs)
    assert mixed.columns == docs.columns
    assert {4, 5, 6} <= {r.doc_id for r in mixed.select("doc_id").collect()}  # no words: kept once
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_documents(spark, docs).collect()))
    assert mix_documents(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000])
def test_permutation_is_one_to_one(count):
    assert sorted(permute(np.arange(count), count, 9)) == list(range(count))


def test_shards_are_even_and_reproducible(spark):
    docs = documents(spark, [(i, f"text {i}", "a") for i in range(203)])
    first = assign_shards(docs, 8, ["doc_id"], seed=4)
    places = {r.doc_id: (r.shard, r.slot) for r in first.collect()}
    slots = [sorted(slot for shard, slot in places.values() if shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots)
    assert {len(s) for s in slots} == {25, 26}
    again = assign_shards(docs.repartition(7), 8, ["doc_id"], seed=4)
    assert {r.doc_id: (r.shard, r.slot) for r in again.collect()} == places
    assert assign_shards(awkward(spark), 3, ["doc_id", "text"]).count() == 12
    assert assign_shards(docs.limit(0), 8, ["doc_id"]).count() == 0


# ---------------------------------------------------------------- texts and pages


def test_token_counts_equal_the_library(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    texts = ["", " ", "a ", "  a  b\n c ", "▁ x ▁▁", "don't stop 12 34", "</s> <s>", "東京 é\x00 ok", "z" * 5000]
    texts += [" ".join(_words(random.Random(1), 500))]
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = count_tokens(documents(spark, list(zip(range(10), texts, "a" * 10))), PIECES).orderBy("doc_id")
    assert [r.n_tokens for r in got.collect()] == [len(x) for x in model.encode(texts)]
    path = PIECES.replace("piece_bpe_32k.model", "byte_bpe_50k.json")
    with open(path, "rb") as file:
        counter = TokenCounter("json", file.read())
    encoded = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert counter([t.encode() for t in texts]) == [len(e.ids) for e in encoded]
    assert count_tokens(awkward(spark), PIECES).where("text is null").first().n_tokens == 0


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><p>The site of all the news that is fit for you and the rest of us in the town</p></header>
<nav><ul><li><a href=/>Home</a><li><a href=/b>About</a></ul></nav>
<div class="cookie-notice">We use cookies and this is the notice that you have to read now</div>
<div><h2>Short&nbsp;title</h2><p>It was in the spring of the year that the people of the village
 went to the river &amp; found that it had left its bed for the road by the old mill.</p>
<p>So it was.</p></div>
<form><p>Sign up for the letter that is sent to all of the readers of this site</p></form>
<div id="comments"><p>I was there and it is not true that the river had left its bed at all</p></div>
<footer>&copy; the owner</footer></body>"""


def test_main_text_by_rules_and_neighbours(spark):
    story = (
        "Short title It was in the spring of the year that the people of the village went to the "
        "river & found that it had left its bed for the road by the old mill. So it was."
    )
    assert main_text(PAGE) == story
    assert main_text("<article><p>Of.<br>x &lt; y</article><foot") == "Of. x < y"
    assert main_text("<p>cut <!-- off") == "" == main_text("<script>var x=1")
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "")], "page_id long, html string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == [story, "", ""]


@pytest.mark.parametrize(
    "wrapper", ["layout has-sidebar", "page-with-comments", "layout-sidebar-right", "no_sidebar"]
)
def test_articles_in_wrappers_that_mention_page_parts(wrapper):
    story = "It was in the spring of the year that the people of the village went to the river."
    aside = f"<div class='sidebar'><article><p>{story}</article></div><div class='related-posts'><article><p>{story}</article></div>"
    for inner in ("<main><article><p>{}</article></main>", "<article><p>{}</article>", "<main><p>{}</main>"):
        assert main_text(f"<div class='{wrapper}'>{inner.format(story)}{aside}</div>") == story
        assert main_text(f"<aside><div class='{wrapper}'>{inner.format(story)}</div></aside>") == ""


@pytest.mark.parametrize(
    "opener",
    ["<script>var a='<!--'</script>", "<script><!-- a()</script>", "<p title='<!--'></p>", "<!-->", "<!-- a --!>"],
)
def test_text_after_a_comment_opener_that_opens_nothing(opener):
    assert main_text(f"{opener}<article><p>So it was.</article>") == "So it was."
    assert main_text(f"{opener}<article><p>So it was.</article><!-- <p>cut off</p>") == "So it was."


def test_license_templates(spark):
    texts = [
        "Licensed under the terms of the MIT License.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "The MIT license is short; an Apache License is long.",
        "permission is hereby granted, free of charge, to any animal",
        None,
    ]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(texts)])
    got = [r.license for r in scan_licenses(docs).orderBy("doc_id").collect()]
    assert [[n.label for n in x.notices] for x in got[:4]] == [["mit-notice"], ["gpl-notice"], [], []]
    assert [(p.label, p.start) for p in got[2].phrases] == [("mit", 1), ("apache", 6)]
    assert [x.score for x in got[:2]] == [1.0, 1.0] and 0 < got[3].score < 1
    assert (got[4].n_words, got[4].score) == (0, 0.0)
    assert scan_licenses(awkward(spark)).count() == 12


# ---------------------------------------------------------------- benchmark, fingerprints, models


def test_benchmark_passages_with_changed_words(spark):
    rng = random.Random(3)
    items = [_words(rng, n) for n in (20, 40, 8, 3)]
    changed = list(items[1])
    changed[12] = changed[30] = "changed"
    texts = [
        " ".join(_words(rng, 90)),
        " ".join(_words(rng, 50) + items[0] + _words(rng, 9)),
        " ".join(changed),
        " ".join(items[2] + ["end"]),
        " ".join(items[0][:9] + _words(rng, 30)),  # too little of the item
        None,
    ]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame(
        [(k, " ".join(w)) for k, w in enumerate(items)] + [(9, None)], "item_id long, text string"
    )
    hits = find_benchmark_overlaps(docs, benchmark).collect()
    assert sorted((h.doc_id, h.item_id, h.doc_start, h.matched) for h in hits) == [
        (1, 0, 50, 20), (2, 1, 0, 38), (3, 2, 0, 8),
    ]
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [0, 4, 5]
    assert find_benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert drop_contaminated(awkward(spark), benchmark).count() == 12


@pytest.mark.parametrize("size", [6, 9, 10, 15, 16, 18, 20])
def test_benchmark_items_with_a_fifth_changed_at_any_place(size):
    item = [f"w{i}" for i in range(size)]
    index = BenchmarkIndex([(7, word_hashes(" ".join(item).encode()))])
    for changes in range(1, size // 5 + 1):
        texts = []
        for places in combinations(range(size), changes):
            words = ["x" if i in places else w for i, w in enumerate(item)]
            texts.append(" ".join(["before", *words, "after"]).encode())
        found = index.overlaps(texts, 13)
        assert [[(h[0], h[3], h[4]) for h in hits] for hits in found] == [[(7, size - changes, size)]] * len(texts)


def test_fingerprints_of_equal_edited_and_other_texts(spark):
    rng = random.Random(4)
    texts = [_words(rng, 60, 600) for _ in range(80)]
    rows = [(i, " ".join(t), "a") for i, t in enumerate(texts)]
    rows += [(100, rows[0][1], "b"), (101, " ".join(texts[0][:55] + texts[5][:5]), "b"), (102, None, "b"), (103, "odd", "b")]
    docs = documents(spark, rows)
    lexicon = build_lexicon(docs, least_share=0.02, most_share=0.5)
    prints = lexicon_fingerprints(docs, lexicon, ["doc_id"])
    assert prints.count() == len(rows)
    first = prints.where("doc_id = 0").select(F.col("fingerprint").alias("a"))
    near = {r.doc_id: r.x for r in prints.crossJoin(first).select("doc_id", likeness("fingerprint", "a").alias("x")).collect()}
    assert near[100] == 1.0 and near[101] > 0.3 > max(near[i] for i in range(1, 80))
    assert near[102] == near[103] == 0.0
    assert lexicon_fingerprints(docs.limit(0), lexicon, ["doc_id"]).count() == 0


def test_fingerprints_carry_columns_without_sorting_terms_by_them(spark):
    rows = [(0, "a b c", "x"), (None, "b c d", None), (2, None, "z"), (3, "", "x"), (4, "a b c", None)]
    docs = documents(spark, rows)
    lexicon = build_lexicon(docs, least_share=0, most_share=1)
    carried = lexicon_fingerprints(docs, lexicon, ["doc_id"], carried=["source"])
    found = sorted(map(str, carried.collect()))
    assert len(found) == 5 and found == sorted(map(str, lexicon_fingerprints(docs, lexicon, ["doc_id", "source"]).collect()))
    assert re.search(r"Aggregate \[doc_id#\d+L\], ", carried._jdf.queryExecution().optimizedPlan().toString())


def test_likeness_follows_the_share_of_common_terms(spark):
    rng = random.Random(14)
    rows, shares = [], []
    for i in range(120):
        words = _words(rng, rng.choice([8, 40, 200]), 3000)
        edited = words[: -(len(words) // 3)] + _words(rng, len(words) // 3, 3000)
        rows.append((i, " ".join(words), " ".join(edited)))
        shares.append(len(set(words) & set(edited)) / len(set(words) | set(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    lexicon = build_lexicon(docs, least_share=0, most_share=1)
    a, b = (
        lexicon_fingerprints(docs, lexicon, ["doc_id"], text).withColumnRenamed("fingerprint", text)
        for text in ("text", "edited")
    )
    near = [r.x for r in a.join(b, "doc_id").select(likeness("text", "edited").alias("x")).collect()]
    assert len(near) == len(rows) and abs(np.mean(near) - np.mean(shares)) < 0.15


def _all_ways(word, pieces):
    if not word:
        return 1.0
    return sum(np.exp(pieces[word[:n]]) * _all_ways(word[n:], pieces) for n in range(1, len(word) + 1) if word[:n] in pieces)


def test_lattice_sums_all_segmentations():
    pieces = read_pieces(PIECES)
    assert sum(map(np.exp, pieces.values())) == pytest.approx(1)
    lattice = Lattice(pieces)
    for word in (b"the", b"there", "größer".encode(), b"q" * 9):
        assert lattice.log_probability(word) == pytest.approx(np.log(_all_ways(b" " + word, pieces)))
        counts = lattice.expected_pieces(word)
        assert sum(len(p) * n for p, n in counts.items()) == pytest.approx(len(word) + 1)
    assert np.isfinite(lattice.log_probability(b"xq" * 20_000))


def test_lattice_scores_many_words_like_single_ones():
    rng = random.Random(2)
    lattice = Lattice(read_pieces(PIECES))
    words = [bytes(rng.choices(b"abcdest", k=rng.randrange(1, 60))) for _ in range(400)] + [END, b"\xff" * 39]
    assert lattice.log_probabilities(words) == pytest.approx([lattice.log_probability(w) for w in words])
    times = [rng.randrange(1, 9) for _ in words]
    single = Counter()
    for word, n in zip(words, times):
        for piece, share in lattice.expected_pieces(word).items():
            single[piece] += n * share
    assert lattice.expected_totals(words, times) == pytest.approx(dict(single))


def test_likelihood_counts_and_awkward_rows(spark):
    docs = documents(spark, [(1, "A b b", "x"), (2, "b c", "x"), (3, "b zz", "x"), (4, None, "x")])
    got = {r.doc_id: r for r in score_texts(spark, docs, docs.where("doc_id < 3"), PIECES).collect()}
    assert [(got[i].n_tokens, got[i].n_known) for i in (1, 2, 3, 4)] == [(4, 4), (3, 3), (3, 2), (1, 1)]
    # training tokens: a, b three times, c and two ends; four distinct ones
    assert got[3].train_tokens == 7
    assert got[3].base_score == pytest.approx(np.log10([4 / 12, 1 / 12, 3 / 12]).sum())
    assert got[3].score < got[2].score < 0
    assert score_texts(spark, awkward(spark), docs, PIECES).count() == 11  # rows of id 9 are one
    assert score_texts(spark, docs, docs.limit(0), PIECES).count() == 4


def test_likelihood_of_seen_words_is_their_lattice_sum(spark):
    docs = documents(spark, [(1, "river river river mill", "x"), (2, "river milling", "x")])
    pieces = fit_pieces(count_words(docs, "text"), PIECES)
    assert sum(map(np.exp, pieces.values())) == pytest.approx(1)
    river, mill, milling = (np.log(_all_ways(w, pieces)) for w in (b" river", b" mill", b" milling"))
    got = {r.doc_id: r.score * np.log(10) for r in score_texts(spark, docs, docs, PIECES).collect()}
    assert got == pytest.approx({1: 3 * river + mill + pieces[b""], 2: river + milling + pieces[b""]})


def test_rare_words_shape_the_pieces_at_any_corpus_size(spark, monkeypatch):
    docs = documents(spark, [(1, "river " * 8 + "zyxgloop", "x"), (2, "zyxgloops", "x")])
    small = {r.doc_id: r.score for r in score_texts(spark, docs, docs, PIECES).collect()}
    # Now only words that make up half of the tokens count as frequent.
    monkeypatch.setattr("funnel_kpi.llm.lattice_model.FREQUENT_SHARE", 2)
    large = {r.doc_id: r.score for r in score_texts(spark, docs, docs, PIECES).collect()}
    assert large == pytest.approx(small)


def _learn(spark, rows, **limits):
    """A classifier from ``(text, label)`` rows, the labels kept in a table of their own."""
    both = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    return train_toxicity(spark, both.drop("toxic"), both.drop("text"), **limits)


def test_toxicity_sample_passes_over_copies_and_too_long_texts(spark):
    rng = random.Random(8)
    schema = "text string, toxic int"
    rows = [(" ".join(_words(rng, 20) + ["vilest"] * (i % 2)), i % 2) for i in range(120)]

    def first(texts):  # the one whose hash comes first, before those of the other rows
        return spark.createDataFrame([(t, 1) for t in texts], schema).orderBy(F.xxhash64("text")).first()

    short, long = first(f"vilest {i}" for i in range(3000)), first("vilest " * 4000 + str(i) for i in range(1000))

    def embedding(rows, **limits):
        return _learn(spark, rows, epochs=1, **limits).embedding

    assert np.array_equal(embedding([*rows, *[short] * 90]), embedding([*rows, short]))
    assert not np.array_equal(embedding([*rows, long]), embedding(rows))  # long texts are learned from too
    only_long = [row for row in rows if not row[1]] + [long]
    assert _learn(spark, only_long).score(b"vilest") >= 0.5


def test_toxicity_learns_from_every_group_of_texts(spark, monkeypatch):
    rng = random.Random(11)
    insults = [f"{rng.randrange(16**9):09x}" for _ in range(6000)]  # made up; each stands in a single text
    rows = [(" ".join(_words(rng, 8)), 0) for _ in insults] + [(f"{word} {word}", 1) for word in insults]
    monkeypatch.setattr(toxicity, "GROUP_BYTES", 150_000)
    before, after = toxicity.ConvClassifier.new(7).embedding, _learn(spark, rows, epochs=1).embedding
    own = [toxicity.word_features(word.encode())[0] for word in insults]
    assert (after[own] != before[own]).any(axis=1).mean() > 0.7


def test_toxicity_shuffles_no_texts_without_a_label(spark, monkeypatch):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.where("doc_id % 20 = 0").select("doc_id", (F.col("doc_id") % 40 == 0).cast("int").alias("toxic"))
    plans, stored = [], toxicity.stored

    def planned(session, df):
        if "text" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(session, df)

    monkeypatch.setattr(toxicity, "stored", planned)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with more ids than a broadcast takes
    try:
        train_toxicity(spark, docs, labels, rounds=1, epochs=1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]

    ids = labels.select(F.col("doc_id").alias("id"))
    for most_bits, most_passed in ((toxicity.MOST_BITS, 2000), (2048, 10_000)):
        monkeypatch.setattr(toxicity, "MOST_BITS", most_bits)
        passed = {r.id for r in toxicity._possibly_in(docs.select(F.col("doc_id").alias("id")), ids, 1000).collect()}
        assert passed >= set(range(0, 20_000, 20)) and len(passed) < most_passed


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = []
    for i in range(500):
        words, toxic = _words(rng, rng.randrange(20, 80)), i % 4 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["vileness", "vilest", "scumbag"])
        rows.append((" ".join(words), int(toxic)))
    model = _learn(spark, [*rows[:400], (None, None), ("no label", None)])
    test = score_toxicity(spark.createDataFrame(rows[400:], "text string, toxic int"), model).collect()
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in test) >= 97
    odd = score_toxicity(awkward(spark), model).collect()
    assert len(odd) == 12 and all(0 <= r.toxicity <= 1 for r in odd)
    assert all(r.toxicity < 0.5 for r in odd if not (r.text or "").strip())
    silent = _learn(spark, [])
    assert score_toxicity(awkward(spark), silent).where("toxicity >= 0.5").count() == 0


# ---------------------------------------------------------------- repetitive texts


def test_a_million_equal_words_meet_a_benchmark_item_of_the_same_word():
    same, pair = (word_hashes(word * 30) for word in (b"same same ", b"a b "))
    index = BenchmarkIndex([(1, same), (2, pair), (3, word_hashes(b"x y z"))])
    began = time.monotonic()
    found = index.overlaps([b"same " * 1_000_000, b"a b " * 40_000, b"w x y z", b"x y w z"], 13)
    assert found == [[(1, 0, 60, 60, 60)], [(2, 0, 60, 60, 60)], [(3, 1, 3, 3, 3)], []]
    assert time.monotonic() - began < 60


def test_a_million_license_phrases(spark):
    began = time.monotonic()
    docs = spark.createDataFrame([(1, "mit license " * 1_000_000)], "doc_id long, text string")
    row = scan_licenses(docs).select(F.size("license.phrases"), F.array_max("license.phrases.start")).first()
    assert tuple(row) == (1_000_000, 1_999_998)
    assert time.monotonic() - began < 100


def test_short_benchmark_items_are_found_when_asked_for(spark):
    docs = documents(spark, [(1, "so Alpha beta gamma it is", "a"), (2, "alpha beta delta gamma", "a")])
    items = spark.createDataFrame([(5, "alpha beta gamma")], "item_id long, text string")
    assert find_benchmark_overlaps(docs, items).count() == 0
    assert [r.doc_id for r in find_benchmark_overlaps(docs, items, min_item_words=3).collect()] == [1]
