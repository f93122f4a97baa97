"""Corpus jobs and pipeline stages over whole tables against plain statements of their results.

All texts, labels and pages in this file are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece

import corpus_pipeline
from funnel_kpi.llm import queries as jobs

TOXIC = ("vileness", "vilest", "scumbag")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
ITEMS = {k: [f"item{k}x{n}" for n in range(16 + k)] for k in range(6)}


def _documents():
    """``(doc_id, text, source)``: near copies, toxic words, notices, leaked items, odd texts."""
    rng = random.Random(12)
    rows = []
    for i in range(1, 421):
        words = [f"Word{rng.randrange(3000)}" for _ in range(rng.randrange(25, 70))]
        if i % 9 == 0:  # a near copy of the one before
            words = rows[-1][1].split()
            words[0] = f"changed{i}"
        elif i % 4 == 0:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(TOXIC)
        elif i % 35 == 1:
            item = list(ITEMS[i % 6])
            item[2] = item[-3] = "other"
            words[10:10] = item
        elif i % 35 == 2:
            words[5:5] = rng.choice(["the MIT License,", "(Apache License)", "GENERAL public license; mit-license"]).split()
        rows.append((i, " ".join(words), rng.choice(["a", "a", "a", "a", "b", "c", None])))
    long = " ".join(f"long{n % 700}" for n in range(6000))
    return rows + [(501, None, "a"), (502, "", None), (503, " \n ", "b"), (504, "größer 東京", "b"), (505, long, "c")]


DOCUMENTS = _documents()
TEXTS = {i: text or "" for i, text, _ in DOCUMENTS}


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode())


def _remainder(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in DOCUMENTS]
    write("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, 1, _is_toxic(i)) for i in TEXTS], "doc_id long, quality int, toxic int")
    write("benchmark", [(k, " ".join(words)) for k, words in ITEMS.items()], "item_id long, text string")
    return folder


def _is_toxic(doc_id):
    return int(any(word in TEXTS[doc_id] for word in TOXIC))


def _by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows) and found.keys() == TEXTS.keys()
    return found


def _groups(size, ids):
    """Smallest id reachable over links of at least 80 % equal shingles, by comparing all pairs."""
    sets = {}
    for i in ids:
        words = _words(TEXTS[i])
        sets[i] = {tuple(words[a : a + size]) for a in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in ids}
    links = [
        (i, j) for i in ids for j in ids
        if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    for _ in ids:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return group, sets


def test_source_mix(spark, tables):
    found = _by_id(jobs.source_mix(spark, tables))
    sizes = defaultdict(int)
    for i, _, source in DOCUMENTS:
        assert found[i]["size"] == len(_words(TEXTS[i]))
        sizes[source] += found[i]["size"]
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (5, 2, 1, 5)))
    targets, left = {}, float(sum(sizes.values()))
    while weights:
        level = left / sum(weights.values())
        full = [s for s, w in weights.items() if w * level > 3 * sizes[s]]
        targets |= {s: 3.0 * sizes[s] for s in full} if full else {s: w * level for s, w in weights.items()}
        left -= sum(targets[s] for s in full)
        weights = {s: w for s, w in weights.items() if s not in targets}
    taken = defaultdict(int)
    for i, _, source in DOCUMENTS:
        row = found[i]
        assert row.source_size == sizes[source] and math.isclose(row.target, targets[source], rel_tol=1e-9)
        assert row.taken <= 3 * row["size"] and row.taken % max(row["size"], 1) == 0
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= max(0.03 * targets[s], 100) for s in targets)


def test_tokens_and_pieces(spark, tables):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    counts, pieces = _by_id(jobs.document_tokens(spark, tables)), _by_id(jobs.document_pieces(spark, tables))
    for i, text in TEXTS.items():
        ids = library.encode(text)
        assert tuple(counts[i])[1:] == (len(text.encode()), len(ids), len(ids) > 4096)
        ids = library.encode(text, add_eos=True)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
        assert tuple(pieces[i])[1:] == (len(ids), *digests)
    assert counts[505].over_limit


def test_likelihood_base(spark, tables):
    found = _by_id(jobs.document_likelihood(spark, tables))
    tokens = {i: [*_words(text), None] for i, text in TEXTS.items()}
    held_out = {i: _remainder(i, 7) == 2 for i in TEXTS}
    seen = Counter(token for i in TEXTS if not held_out[i] for token in tokens[i])
    total = seen.total()
    for i, row in found.items():
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens[i])
        known = sum(seen[t] > 0 for t in tokens[i])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[i], len(tokens[i]), known, total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0


def test_document_groups(spark, tables):
    found = _by_id(jobs.document_groups(spark, tables))
    group, sets = _groups(2, list(TEXTS))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in TEXTS
    }
    assert sum(group[i] != i for i in TEXTS) > 20


def test_licenses(spark, tables):
    for i, row in _by_id(jobs.document_licenses(spark, tables)).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", TEXTS[i].encode().lower().decode())
        places = [
            (a, label) for phrase, label in PHRASES.items() for a in range(len(words))
            if words[a : a + len(phrase.split())] == phrase.split()
        ]
        starts, labels = [a for a, _ in places], {label for _, label in places}
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_benchmark_overlaps(spark, tables):
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_overlaps(spark, tables).collect()}
    held = {(i, k) for i, text in TEXTS.items() for k in ITEMS if f"item{k}x4 " in text}
    assert found == held and len(held) > 5


def test_shards(spark, tables):
    found = _by_id(jobs.document_shards(spark, tables))
    slots = defaultdict(list)
    for i, row in found.items():
        data = TEXTS[i].encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_toxicity_on_documents_not_learned_from(spark, tables):
    found = _by_id(jobs.document_toxicity(spark, tables))
    for i, row in found.items():
        assert row.held_out == (_remainder(i, 5) == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [i for i in found if found[i].held_out]
    assert sum(found[i].predicted == _is_toxic(i) for i in held_out) >= 0.9 * len(held_out)


def test_pipeline_stages(spark, tables):
    docs = jobs.table(spark, tables, "documents")
    stages = dict(corpus_pipeline.STAGES)

    def kept(name):
        rows = stages[name](spark, docs, tables)
        assert rows.columns == docs.columns
        return [r.doc_id for r in rows.collect()]

    clean = set(kept("toxicity"))
    assert sum((i in clean) != _is_toxic(i) for i in TEXTS) >= 0.97 * len(TEXTS)
    group, _ = _groups(5, list(TEXTS))
    assert sorted(group[i] for i in kept("near_duplicates")) == sorted(set(group.values()))
    leaks = {i for i, text in TEXTS.items() if re.search(r"item\dx4 ", text)}
    assert sorted(kept("decontamination")) == sorted(TEXTS.keys() - leaks)
    plan = _by_id(jobs.source_mix(spark, tables))
    assert Counter(kept("mixing")) == Counter({i: r.copies for i, r in plan.items() if r.copies})
    shards = stages["sharding"](spark, docs, tables)
    assert len({(r.shard, r.slot) for r in shards.collect()}) == len(TEXTS)
