"""Spelling variants, resampling and piece ids against plain versions and the exact library.

All texts in this file are made up for the tests; some are deliberately misspelled.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece

from funnel_kpi.llm.piece_ids import ChunkTable, decode_pieces, encode_pieces
from funnel_kpi.llm.spelling_variants import LetterTree, letter_counts, near_pairs, spelling_forms
from funnel_kpi.llm.target_resampling import draw_by_weight, ngram_crcs, weigh_by_target
from funnel_kpi.llm.text import terms_of
from tests.llm.rows import awkward, documents

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PIECES)


# ---------------------------------------------------------------- spelling variants


def _edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b}
    near |= {a + c + b for a, b in cuts for c in letters}
    near |= {a + c + b[1:] for a, b in cuts if b for c in letters}
    return near - {word}


def _forms(counts, ratio):
    letters = set("".join(counts))
    out = {}
    for word, n in counts.items():
        near = [w for w in _edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        usual = best if best and counts[best] >= ratio * n else None
        out[word] = (usual, n, len(near), counts.get(usual))
    root = {}
    for word in out:
        last = word
        while out[last][0]:
            last = out[last][0]
        root[word] = last
    return {w: (f, root[w], n, k, m) for w, (f, n, k, m) in out.items()}


def test_spelling_forms_equal_brute_force(spark):
    rng = random.Random(3)
    words = Counter()
    for n in (400, 400, 60, 30):
        word = "".join(rng.choice("abcdeéß") for _ in range(rng.randrange(6, 9)))
        for _ in range(4):
            words[word] += n
            n = max(1, n // rng.choice([2, 6]))
            word = rng.choice(sorted(w for w in _edits(word, "abcdeéß") if len(w) >= 5))
    words["aaaaaaaaaaaa"] = 7
    tokens = [w.upper() if w.isascii() else w for w in words.elements()]
    rng.shuffle(tokens)
    docs = documents(spark, [(i, "; ".join(tokens[i::9]), "a") for i in range(9)] + [(9, None, "a")])
    got = {r[0]: tuple(r)[1:] for r in spelling_forms(spark, docs, 6, 5, 3).collect()}
    assert got == _forms({w: n for w, n in words.items() if len(w) >= 6 and n >= 5}, 3)


def test_words_with_the_same_letters_are_told_apart():
    rng = random.Random(1)
    points = sorted({"".join(rng.sample("abcdefgh", 8)) for _ in range(500)})
    queries = sorted({p.replace("a", "b", 1) for p in points[:50]} | {p[1:] for p in points[:50]})
    for length in (7, 8):
        asked = [q for q in queries if len(q) == length]
        q, p = near_pairs(points, asked)
        letters = set("abcdefgh")
        assert {(asked[i], points[j]) for i, j in zip(q, p)} == {
            (a, b) for a in asked for b in points if b in _edits(a, letters)
        }


def test_every_point_lies_in_one_box():
    rng = random.Random(2)
    counts = letter_counts(["".join(rng.choices("abcdefghij", k=9)) for _ in range(3000)])
    rows = [row for _, found in LetterTree(counts[:500], 10).reach(counts, 0, 0) for row in found]
    assert sorted(rows) == list(range(3000))


def test_spelling_forms_awkward_rows(spark):
    assert spelling_forms(spark, awkward(spark), 3, 1, 2).where("word = 'twice'").first().n == 2
    assert spelling_forms(spark, awkward(spark).limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_forms(spark, awkward(spark), ratio=1)


# ---------------------------------------------------------------- resampling


def test_ngram_crcs_equal_direct_ones():
    rng = random.Random(4)
    parts = ["a", "Bc", "d-e", "größer", "x" * 700]
    texts = [None, b"", b" ; ", b"one"]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(40))).encode() for _ in range(30)]
    crcs, owner, _ = ngram_crcs(texts, 3)
    direct = [
        (i, zlib.crc32(b" ".join(words[a : a + n])))
        for i, words in enumerate(map(terms_of, texts))
        for n in (1, 2, 3)
        for a in range(len(words) - n + 1)
    ]
    assert sorted(zip(owner.tolist(), crcs.tolist())) == sorted(direct)


def test_draw_equals_plain_version(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{rng.randrange(60)}" for _ in range(rng.randrange(30))), "a") for i in range(300)]
    rows += [(300, None, "a")]
    wanted = [(0, " ".join(f"w{k}" for k in range(9)), "b")]
    weighed = weigh_by_target(documents(spark, rows), documents(spark, wanted), words=2, buckets=50)
    eligible = weighed.n_words >= 5
    got = {r.doc_id: r for r in draw_by_weight(spark, weighed, 10, eligible, seed=7).collect()}

    def features(text):
        words = re.findall(r"\w+", text or "")
        runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
        return [zlib.crc32(run.encode()) % 50 for run in runs]

    source, target = (Counter(f for _, t, _ in some for f in features(t)) for some in (rows, wanted))
    scores = {}
    for i, text, _ in rows:
        gains = [
            math.floor(1000 * math.log(
                (target[f] + 1) * (source.total() + 50) / ((source[f] + 1) * (target.total() + 50))
            ))
            for f in features(text)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        share = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scores[i] = weight + math.floor(-1000 * math.log(-math.log(share)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(gains), weight, scores[i])
    able = sorted((i for i, t, _ in rows if len((t or "").split()) >= 5), key=lambda i: (-scores[i], i))
    drawn = sorted((r["rank"], i) for i, r in got.items() if r["rank"])
    assert drawn == list(enumerate(able[: len(able) // 10], 1))


def test_draw_awkward_rows(spark):
    docs = awkward(spark)
    weighed = weigh_by_target(docs, docs)
    drawn = draw_by_weight(spark, weighed, 100)
    assert sorted(r["rank"] for r in drawn.collect()) == list(range(1, docs.count() + 1))
    assert set(docs.columns) <= set(drawn.columns)
    assert draw_by_weight(spark, weigh_by_target(docs.limit(0), docs), 50).count() == 0


# ---------------------------------------------------------------- piece ids


def test_chunks_give_the_ids_of_whole_texts(library):
    rng = random.Random(8)
    parts = [" ", "  ", "▁", "a", "the", "größer", "東京", "\n", "\x00", "<s>", "é", " ", "ing"]
    texts = ["", " ", "a ", " a"] + ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(2000)]
    with open(PIECES, "rb") as file:
        found = ChunkTable(file.read(), end=True)([t.encode() for t in texts]).to_pylist()
    assert found == [library.encode(t, add_eos=True) for t in texts]


def test_encode_and_decode_awkward_rows(spark, library):
    docs = awkward(spark)
    rows = decode_pieces(encode_pieces(docs, PIECES), PIECES).collect()
    assert len(rows) == docs.count() and set(docs.columns) < set(rows[0].asDict())
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)
    assert encode_pieces(docs.limit(0), PIECES, end=False).count() == 0
