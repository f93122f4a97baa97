"""Text likelihood under a subword lattice: all segmentations of every word count.

The pieces come from an existing vocabulary. Its scores start the piece probabilities, which
are then refitted to all words of the training texts. Every word, seen or not, has the
summed probability of all its segmentations; the end of a text is a piece of its own.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.llm.text import words_of
from funnel_kpi.sources.tables import stored

# A word counts as frequent from one in this many tokens on, so there are never more of them.
FREQUENT_SHARE = 1_000_000
FLUSH_WORDS = 500_000
FIT_ROUNDS = 3
SHORT_BYTES = 40  # longer words, and very unlikely ones, are scored one by one
LEAST_SUM = 1e-250
END = b" "  # no word holds a space
END_PIECE = b""


def read_pieces(vocabulary: str) -> dict[bytes, float]:
    """Log-probabilities of the pieces of a sentencepiece model file, from its scores.

    Vocabularies that score an entry by its rank get a probability falling with the rank;
    others keep their log-probabilities. Word beginnings are written as a space. All 256
    single bytes are pieces, so every word has a segmentation. The end of a text starts out as
    likely as the likeliest piece.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    pieces: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if model.is_byte(i) or model.is_control(i) or model.is_unknown(i):
            continue
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if b" " not in piece[1:]:
            pieces[piece] = model.get_score(i)
    by_rank = min(pieces.values(), default=0.0) < -1000
    weights = {p: 1 / (10 - s) if by_rank else math.exp(s) for p, s in pieces.items()}
    least = min(weights.values(), default=1.0)
    for b in range(256):
        weights.setdefault(bytes([b]), least / 256)
    weights[END_PIECE] = max(weights.values())
    total = sum(weights.values())
    return {p: math.log(w / total) for p, w in weights.items()}


class Lattice:
    """All ways to write a word as pieces, summed by the forward recursion.

    Sums are held relative to a running logarithm, so words of any length keep their precision.
    """

    def __init__(self, pieces: dict[bytes, float]):
        self.longest = max(map(len, pieces))
        # Probability of each piece, 0 for mere beginnings of pieces.
        self.weights = {p[:n]: 0.0 for p in pieces for n in range(1, len(p))}
        self.weights.update({p: math.exp(score) for p, score in pieces.items()})
        self.tree = None

    def _forward(self, text: bytes) -> tuple[list[float], list[float]]:
        """Per position, the sum over the ways to reach it and the logarithm it is relative to."""
        size, weight = len(text), self.weights.get
        sums, logs = [0.0] * (size + 1), [0.0] * (size + 1)
        sums[0], log = 1.0, 0.0
        for i in range(size):
            here = sums[i]
            if 0.0 < here < 1e-100:
                log += math.log(here)
                for j in range(i, min(size, i + self.longest) + 1):
                    sums[j] /= here
                here = 1.0
            logs[i] = log
            j = i + 1
            w = weight(text[i:j])
            while w is not None:
                if w:
                    sums[j] += here * w
                j += 1
                w = weight(text[i:j]) if j <= size else None
        logs[size] = log
        return sums, logs

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tree": None}

    def _steps(self) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The pieces as a tree: the node after a node and a byte, each node's weight and text."""
        if self.tree is None:
            texts = [b"", *(p for p in self.weights if p)]
            nodes = {text: k for k, text in enumerate(texts)}
            after = np.full((len(texts) + 1, 256), len(texts), np.int32)  # the last node leads nowhere
            for text, k in nodes.items():
                if text:
                    after[nodes[text[:-1]], text[-1]] = k
            self.tree = after, np.array([0.0, *(self.weights[t] for t in texts[1:])]), texts
        return self.tree

    def _side_by_side(self, words: list[bytes]) -> tuple[np.ndarray, list[tuple]]:
        """The forward recursion over words of equal length at once: sums and the pieces used."""
        after, weights, _ = self._steps()
        letters = np.frombuffer(b"".join(b" " + w for w in words), np.uint8).reshape(len(words), -1).T
        sums = np.zeros((len(letters) + 1, len(words)))
        sums[0] = 1.0
        pieces = []
        for i in range(len(letters)):
            rows, node = np.arange(len(words)), np.zeros(len(words), np.int32)
            for j in range(i + 1, len(letters) + 1):
                node = after[node, letters[j - 1][rows]]
                found = np.flatnonzero(node < len(weights))
                rows, node = rows[found], node[found]
                if not len(rows):
                    break
                weight = weights[node]
                sums[j][rows] += sums[i][rows] * weight
                pieces.append((i, j, rows, node, weight))
        return sums, pieces

    def _lots(self, words: list[bytes]) -> Iterator[np.ndarray]:
        """Places of the short words, those of equal length together."""
        sizes = np.array([0 if word == END else len(word) for word in words], np.int64)
        for size in np.unique(sizes[(sizes > 0) & (sizes <= SHORT_BYTES)]):
            yield np.flatnonzero(sizes == size)

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """:meth:`log_probability` of many words, short ones side by side."""
        out = np.full(len(words), -np.inf)
        for lot in self._lots(words):
            ends = self._side_by_side([words[k] for k in lot])[0][-1]
            out[lot] = np.where(ends > LEAST_SUM, np.log(np.maximum(ends, LEAST_SUM)), -np.inf)
        for k, word in enumerate(words):
            if out[k] == -np.inf:
                out[k] = self.log_probability(word)
        return out

    def expected_totals(self, words: list[bytes], times: list[int]) -> dict[bytes, float]:
        """How often each piece occurs in all words together, each standing ``times`` times."""
        texts = self._steps()[2]
        total = np.zeros(len(texts))
        alone = set(range(len(words)))
        number = np.array(times, float)
        for lot in self._lots(words):
            sums, pieces = self._side_by_side([words[k] for k in lot])
            good = sums[-1] > LEAST_SUM
            alone.difference_update(lot[good].tolist())
            # Occurrences that pass each position, handed from the end to the start.
            passing = np.zeros_like(sums)
            passing[-1] = np.where(good, number[lot], 0.0)
            sums = np.maximum(sums, 1e-300)
            shares = []
            for i, j, rows, _, weight in reversed(pieces):
                share = passing[j][rows] * weight * sums[i][rows] / sums[j][rows]
                passing[i][rows] += share
                shares.append(share)
            nodes = np.concatenate([node for _, _, _, node, _ in reversed(pieces)])
            total += np.bincount(nodes, np.concatenate(shares), len(texts))
        counts: dict[bytes, float] = defaultdict(float)
        for k in np.flatnonzero(total):
            counts[texts[k]] = float(total[k])
        for k in alone:
            for piece, share in self.expected_pieces(words[k]).items():
                counts[piece] += times[k] * share
        return counts

    def log_probability(self, word: bytes) -> float:
        """Natural log of the summed probability of all segmentations of ``word``, or of the end."""
        if word == END:
            return math.log(self.weights[END_PIECE])
        sums, logs = self._forward(b" " + word)
        return math.log(sums[-1]) + logs[-1]

    def expected_pieces(self, word: bytes) -> dict[bytes, float]:
        """How often each piece occurs in a segmentation of ``word``, on average."""
        if word == END:
            return {END_PIECE: 1.0}
        text = b" " + word
        sums, logs = self._forward(text)
        size, weight = len(text), self.weights.get
        counts: dict[bytes, float] = defaultdict(float)
        # Share of all segmentations that pass each position, handed from the end to the start.
        passing = [0.0] * size + [1.0]
        for i in range(size - 1, -1, -1):
            j = i + 1
            w = weight(text[i:j]) if sums[i] else None
            while w is not None:
                if w and passing[j]:
                    share = passing[j] * w * sums[i] / sums[j]
                    if logs[i] != logs[j]:
                        share *= math.exp(logs[i] - logs[j])
                    counts[text[i:j]] += share
                    passing[i] += share
                j += 1
                w = weight(text[i:j]) if j <= size else None
        return counts


def _refit(counts: DataFrame, pieces: dict[bytes, float]) -> dict[bytes, float]:
    """One round of expectation and maximisation over ``counts(word, n)``, every token counted."""
    lattice = Lattice(pieces)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[bytes, float] = defaultdict(float)
        for batch in batches:
            found = lattice.expected_totals(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for piece, n in found.items():
                total[piece] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.float64())],
            names=["piece", "n"],
        )

    expected = counts.select("word", "n").mapInArrow(expect, "piece binary, n double")
    found = {bytes(piece): n for piece, n in expected.groupBy("piece").agg(F.sum("n")).collect()}
    total = sum(found.values()) + 0.01 * len(pieces)
    return {p: math.log((found.get(p, 0.0) + 0.01) / total) for p in pieces}


def fit_pieces(counts: DataFrame, vocabulary: str) -> dict[bytes, float]:
    """Log-probabilities of the pieces of ``vocabulary``, fitted to ``counts(word, n)`` if any."""
    pieces = read_pieces(vocabulary)
    for _ in range(0 if counts.isEmpty() else FIT_ROUNDS):
        pieces = _refit(counts, pieces)
    return pieces


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``(word, n)`` over all texts, the end of each text counted as the word ``END``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(seen: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                names=["word", "n"],
            )

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(words_of(text))
                seen[END] += 1
                if len(seen) > FLUSH_WORDS:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    counted = docs.select(text_col).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class WordScores:
    """The two log10 probabilities of a word: from its training count and from its spelling."""

    tokens: int
    distinct: int
    lattice: Lattice

    def base(self, count: int) -> float:
        return math.log10((count + 1) / (self.tokens + self.distinct + 1))

    def spelled(self, words: list[bytes]) -> dict[bytes, float]:
        """log10 of each word's lattice probability."""
        distinct = list(set(words))
        scores = self.lattice.log_probabilities(distinct) / math.log(10)
        return dict(zip(distinct, scores.tolist()))


def score_texts(
    spark: SparkSession,
    docs: DataFrame,
    training: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """log10 probability of every whole text, learning word counts from all ``training`` texts.

    Returns ``id_col``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (word frequencies with one added to each count) and
    ``score`` (all segmentations). Missing and empty texts consist of their end. Rows that
    share an id are scored together as one text. Without training texts only spelling counts.

    Frequent words, at most a million by definition, are scored where the text is read; only
    the rare words of each text travel, to meet their counts.
    """
    counts = stored(spark, count_words(training, text_col))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") * FREQUENT_SHARE >= tokens)
    scores = WordScores(tokens, distinct, Lattice(fit_pieces(counts, vocabulary)))
    counted = {bytes(word): n for word, n in frequent.toLocalIterator()}
    table = {word: (scores.base(counted[word]), spelled) for word, spelled in scores.spelled(counted).items()}
    shared = spark.sparkContext.broadcast((table, scores))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text one row of sums over frequent words, and one row per rare word."""
        table, _ = shared.value
        for batch in batches:
            ids, words, times, known, base, score = [], [], [], [], [], []
            for k, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                found, a, b = 0, 0.0, 0.0
                own = Counter(words_of(text))
                own[END] = 1
                for word, n in own.items():
                    hit = table.get(word)
                    if hit:
                        found += n
                        a += n * hit[0]
                        b += n * hit[1]
                    else:
                        ids.append(k)
                        words.append(word)
                        times.append(n)
                rare = len(ids) - len(known)
                known += [0] * rare
                base += [0.0] * rare
                score += [0.0] * rare
                ids.append(k)
                words.append(b" %d" % (k % 4096))  # a key no word has, spread over the tasks
                times.append(found)
                known.append(found)
                base.append(a)
                score.append(b)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(ids, pa.int64())),
                    pa.array(words, pa.binary()),
                    pa.array(times, pa.int64()),
                    pa.array(known, pa.int64()),
                    pa.array(base, pa.float64()),
                    pa.array(score, pa.float64()),
                ],
                names=["id", "word", "times", "known", "base", "score"],
            )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score the rare words with their counts; pass the sums of frequent ones on."""
        _, scores = shared.value
        for batch in batches:
            known, base, score = (batch.column(i).to_pylist() for i in (3, 4, 5))
            words, times, counts = (batch.column(i).to_pylist() for i in (1, 2, 6))
            spelled = scores.spelled([word for word in words if word == END or word[:1] != b" "])
            for i, (word, n, count) in enumerate(zip(words, times, counts)):
                if word in spelled:
                    known[i] = n if count else 0
                    base[i] = n * scores.base(count or 0)
                    score[i] = n * spelled[word]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(known, pa.int64()),
                    pa.array(base, pa.float64()),
                    pa.array(score, pa.float64()),
                ],
                names=["id", "times", "known", "base", "score"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    parts = docs.select(id_col, text_col).mapInArrow(
        split, f"id {id_type}, word binary, times long, known long, base double, score double"
    )
    return (
        parts.join(counts, "word", "left")
        .select("id", "word", "times", "known", "base", "score", "n")
        .mapInArrow(finish, f"id {id_type}, times long, known long, base double, score double")
        .groupBy(F.col("id").alias(id_col))
        .agg(
            F.sum("times").alias("n_tokens"),
            F.sum("known").alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            F.sum("base").alias("base_score"),
            F.sum("score").alias("score"),
        )
    )
