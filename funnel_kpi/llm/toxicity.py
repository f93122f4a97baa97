"""Toxicity scores from a small convolutional text classifier.

Groups of labelled texts are learned from side by side, each by numpy within a task; after every
round Spark averages what the groups have learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnel_kpi.llm.text import STOP_WORDS, map_texts, terms_of
from funnel_kpi.sources.tables import stored

BUCKETS = 1 << 15
DIMENSIONS = 16
WIDTHS = (1, 2, 3)
FILTERS = 16
PREFIXES = (4, 5)
WINDOW = 50_000
KNOWN_WORDS = 600_000
GROUP_BYTES = 16_000_000
# Size of the bitmap of ids that tells which texts may be labelled: 8 MB at most.
BITS_PER_ID = 8
MOST_BITS = 1 << 26
# Fewer texts than this are all learned from, and thresholds are set on the same texts.
LEAST_TEXTS = 200
# Log-odds are counted in steps of 1 / STEPS to set the thresholds.
STEPS = 256

_LANGUAGES = {
    word.encode(): [k for k, words in enumerate(STOP_WORDS.values()) if word in words.split()]
    for words in STOP_WORDS.values()
    for word in words.split()
}


def word_features(word: bytes) -> list[int]:
    """Hash buckets of a word: the whole word and its first bytes, which inflections share."""
    return [crc32(word) % BUCKETS, *[crc32(word[:n], n) % BUCKETS for n in PREFIXES]]


def guess_language(words: set[bytes]) -> int:
    """Index of the language with most stop words among ``words``; -1 if there are none."""
    votes = [0] * len(STOP_WORDS)
    for word in _LANGUAGES.keys() & words:
        for k in _LANGUAGES[word]:
            votes[k] += 1
    return votes.index(max(votes)) if any(votes) else -1


@dataclass
class ConvClassifier:
    """Word embeddings hashed into buckets, filters over 1 to 3 words, maximum over the text."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: (width, dimensions, filters)
    biases: list[np.ndarray]
    output: np.ndarray
    offset: float = 0.0
    thresholds: dict[int, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.vectors = np.empty((1024, DIMENSIONS), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "vectors")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    @classmethod
    def new(cls, seed: int, silent: bool = False) -> ConvClassifier:
        """Random weights; ``silent`` weights score every text 0.12."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
            [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
            [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
            rng.normal(0, 0 if silent else 0.1, FILTERS * len(WIDTHS)).astype(np.float32),
            offset=-2.0,
        )

    def _conv(self, x: np.ndarray, k: int) -> np.ndarray:
        n = len(x) - WIDTHS[k] + 1
        return sum(x[i : i + n] @ self.filters[k][i] for i in range(WIDTHS[k]))

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter and where it starts; 0 where nothing responds."""
        top, at = [], []
        for k, width in enumerate(WIDTHS):
            if len(x) < width:
                top.append(np.zeros(FILTERS, np.float32))
                at.append(np.full(FILTERS, -1))
                continue
            y = self._conv(x, k)
            where = y.argmax(0)
            value = y[where, np.arange(FILTERS)] + self.biases[k]
            top.append(np.maximum(value, 0))
            at.append(np.where(value > 0, where, -1))
        return np.concatenate(top), np.concatenate(at)

    def _vectors(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = list(set(words).difference(known))
        if new:
            n = len(known)
            ids = np.array([word_features(w) for w in new])
            if n + len(new) > len(self.vectors):
                grown = np.empty((2 * (n + len(new)), DIMENSIONS), np.float32)
                grown[:n] = self.vectors[:n]
                self.vectors = grown
            self.vectors[n : n + len(new)] = self.embedding[ids].sum(1)
            known.update(zip(new, range(n, n + len(new))))
        return self.vectors[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]

    def margin(self, words: list[bytes]) -> float:
        """Log-odds of the label before calibration, over the whole text in bounded windows."""
        best = np.zeros(FILTERS * len(WIDTHS), np.float32)
        for start in range(0, len(words), WINDOW):
            part = words[start : start + WINDOW + max(WIDTHS) - 1]
            best = np.maximum(best, self.pooled(self._vectors(part))[0])
        return float(best @ self.output + self.offset)

    def score(self, value: bytes | None) -> float:
        """Probability-like score in 0 to 1; 0.5 is the threshold of the text's language."""
        words = terms_of(value)
        margin = self.margin(words)
        shift = self.thresholds.get(guess_language(set(words)), self.thresholds.get(-1, 0.0))
        return float(1 / (1 + np.exp(-np.clip(margin - shift, -30, 30))))


def _weights(model: ConvClassifier) -> np.ndarray:
    """All weights as rows of ``DIMENSIONS``: embedding, filters, biases, output, offset."""
    parts = [model.embedding, *model.filters, *model.biases, model.output, np.full(DIMENSIONS, model.offset)]
    return np.concatenate([part.reshape(-1, DIMENSIONS) for part in parts]).astype(np.float32)


def _model(weights: np.ndarray) -> ConvClassifier:
    """The classifier whose weights are views of ``weights``, apart from the offset."""
    ends = np.cumsum([BUCKETS, *[w * DIMENSIONS for w in WIDTHS], *[1] * len(WIDTHS), len(WIDTHS), 1])
    embedding, *rest, output, offset = np.split(weights, ends[:-1])
    filters = [part.reshape(w, DIMENSIONS, FILTERS) for w, part in zip(WIDTHS, rest)]
    biases = [part.reshape(FILTERS) for part in rest[len(WIDTHS) :]]
    return ConvClassifier(embedding, filters, biases, output.reshape(-1), float(offset[0, 0]))


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, list, list]]:
    """Each group's number, the features of its words, its texts as word numbers and their labels."""
    group, known, texts, labels = None, {}, [], []

    def parsed():
        features = np.array([word_features(w) for w in known], np.int32).reshape(len(known), 1 + len(PREFIXES))
        return group, features, texts, labels

    for batch in batches:
        columns = batch.column("group").to_pylist(), batch.column("y").to_pylist(), batch.column("text")
        for own, label, text in zip(*columns):
            if own != group:
                if texts:
                    yield parsed()
                group, known, texts, labels = own, {}, [], []
            words = terms_of(text.as_py().encode())
            texts.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)))
            labels.append(label)
    if texts:
        yield parsed()


def _learner(weights: np.ndarray, squares: np.ndarray, share: float, seed: int, epochs: int):
    """Go on learning from each group of texts by itself; gives the rows of weights it changed."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, *texts in _text_groups(batches):
            own, own_squares = weights.copy(), squares.copy()
            _descend(own, own_squares, *texts, share, np.random.default_rng((seed, group)), epochs)
            changed = np.flatnonzero((own_squares != squares).any(axis=1))
            ends = np.arange(len(changed) + 1, dtype=np.int32) * DIMENSIONS
            lists = [pa.ListArray.from_arrays(ends, part[changed].ravel()) for part in (own, own_squares)]
            yield pa.RecordBatch.from_arrays([pa.array(changed, pa.int32()), *lists], names=["row", "w", "s"])

    return learn


def _descend(
    weights: np.ndarray,
    all_squares: np.ndarray,
    features: np.ndarray,
    texts: list[np.ndarray],
    labels: list[int],
    share: float,
    rng: np.random.Generator,
    epochs: int,
) -> None:
    """Stochastic gradient descent with per-weight step sizes on the logistic loss, in place."""
    model, sums = _model(weights), _model(all_squares)
    weight = [0.5 / (1 - share), 0.5 / share]
    params = [*model.filters, *model.biases, model.output]
    squares = [*sums.filters, *sums.biases, sums.output]
    row_squares = all_squares[:BUCKETS, 0]
    offset_square = sums.offset
    rate = 0.05
    distinct = [np.unique(text, return_inverse=True) for text in texts]
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            used, positions = distinct[i]
            x = model.embedding[features[used]].sum(1)[positions]
            top, at = model.pooled(x)
            p = 1 / (1 + np.exp(-np.clip(top @ model.output + model.offset, -30, 30)))
            error = float(weight[labels[i]] * (p - labels[i]))
            if abs(error) < 1e-3:
                continue
            back = error * model.output * (top > 0)
            grads = [np.zeros_like(p) for p in params]
            grads[-1][:] = error * top + 1e-4 * model.output
            ids, slopes = [], []
            for k, width in enumerate(WIDTHS):
                own = np.flatnonzero(at[k * FILTERS : (k + 1) * FILTERS] >= 0)
                if not len(own):
                    continue
                pull = back[k * FILTERS + own]
                span = at[k * FILTERS + own][:, None] + np.arange(width)
                grads[len(WIDTHS) + k][own] = pull
                grads[k][:, :, own] = (pull[:, None, None] * x[span]).transpose(1, 2, 0)
                word_grad = pull[:, None, None] * model.filters[k][:, :, own].transpose(2, 0, 1)
                ids.append(features[texts[i][span]].reshape(-1, features.shape[1]))
                slopes.append(word_grad.reshape(-1, DIMENSIONS))
            for param, grad, square in zip(params, grads, squares):
                square += grad * grad
                param -= rate * grad / np.sqrt(square)
            offset_square += error * error
            model.offset -= rate * error / offset_square**0.5
            if ids:
                rows_hit, slope = np.concatenate(ids), np.concatenate(slopes)
                np.add.at(row_squares, rows_hit, (slope**2).mean(1)[:, None])
                step = rate * slope[:, None, :] / np.sqrt(row_squares[rows_hit])[:, :, None]
                np.subtract.at(model.embedding, rows_hit, step)
    weights[-1], all_squares[-1] = model.offset, offset_square


def _threshold(counts: list[tuple[float, int, int]]) -> float:
    """The cut with the fewest errors, in the middle of the gap between neighbours.

    ``counts`` has the number of texts without and with the label at each margin.
    """
    m, clean, toxic = np.array(sorted(counts)).T
    errors = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
    padded = np.concatenate(([m[0] - 2], m, [m[-1] + 2]))
    best = np.flatnonzero(errors == errors.min())
    k = best[np.argmax(padded[best + 1] - padded[best])]
    return float((padded[k] + padded[k + 1]) / 2)


def _thresholds(model: ConvClassifier, texts: DataFrame) -> dict[int, float]:
    """The best cut over all ``texts``, and for each language with 20 texts of either label its own."""

    def judge(batch: list[bytes | None]) -> list[dict]:
        parsed = [terms_of(text) for text in batch]
        return [
            {"language": guess_language(set(w)), "step": round(float(np.clip(model.margin(w), -50, 50)) * STEPS)}
            for w in parsed
        ]

    judged = map_texts(texts.select("y", "text"), "text", "m struct<language: int, step: int>", {"m": judge})
    counts = judged.groupBy("m.language", "m.step").agg(F.count_if(F.col("y") == 0), F.count_if(F.col("y") == 1))
    found: dict[int, dict[int, list[int]]] = {-1: {}}
    for language, step, clean, toxic in counts.collect():
        for k in {-1, language}:
            held = found.setdefault(k, {}).setdefault(step, [0, 0])
            held[0] += clean
            held[1] += toxic
    return {
        k: _threshold([(step / STEPS, *n) for step, n in steps.items()])
        for k, steps in found.items()
        if k == -1 or min(map(sum, zip(*steps.values()))) >= 20
    }


def _possibly_in(docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """The rows of ``docs(id, ...)`` whose id stands in ``ids(id)``, and a few in a hundred of the others.

    A bitmap of the ids' hashes goes to every task, so that an exact match by id that follows need
    not shuffle every text. An id sets three bits of one word, and only one bit where the bounded
    bitmap has too little room for more. With over 8 million ids more other rows pass.
    """
    bits = min(MOST_BITS, max(64, 1 << (BITS_PER_ID * n_ids - 1).bit_length()))
    hashed = F.xxhash64("id")
    word = F.pmod(F.shiftright(hashed, 6), F.lit(bits // 64))
    places = [F.pmod(F.shiftright(hashed, k), F.lit(64)).cast("int") for k in (0, 40, 50)]
    marks = F.lit(0).cast("long")
    for place in places if bits >= 4 * n_ids else places[:1]:
        marks = marks.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    bitmap = ids.groupBy(word.alias("_word")).agg(F.bit_or(marks).alias("_bits"))
    met = docs.where("id is not null").join(F.broadcast(bitmap), word == F.col("_word"))
    return met.where(F.col("_bits").bitwiseAND(marks) == marks).select(docs.columns)


def train_toxicity(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rounds: int = 3,
    epochs: int = 2,
    seed: int = 7,
) -> ConvClassifier:
    """Train on all labelled whole texts, then calibrate per language.

    Copies of a text with the same label count once. Texts are dealt by their id into groups of
    about ``GROUP_BYTES``. In each of ``rounds`` every group goes on from the common weights for
    ``epochs`` passes, and the weights it changed are averaged with those of the other groups. A
    fifth of the texts is kept from training to set, per language guessed from the text, the
    threshold that the score maps to 0.5; languages with under 20 such texts of a label use the
    common one. Rows without a label are not used; with no row of one of the labels every text
    scores below 0.5.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1).
    """
    text, digest = F.coalesce(F.col(text_col), F.lit("")), F.xxhash64(text_col)
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("y"))
    marks = docs.select(id_col, digest.alias("h"), F.octet_length(text).alias("n"))
    single = marks.join(known, id_col).groupBy("h", "y").agg(F.min(id_col).alias("id"), F.min("n").alias("n"))
    chosen = stored(spark, single.select("id", "y", "n"))
    total, toxic, size = chosen.agg(F.count("*"), F.count_if(F.col("y") == 1), F.sum("n")).first()
    if not 0 < toxic < total:
        return ConvClassifier.new(seed, silent=True)
    groups = -(-size // GROUP_BYTES) or 1
    held_out = (F.pmod(F.xxhash64("h"), F.lit(5)) == 0) & F.lit(total >= LEAST_TEXTS)
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group")
    named = docs.select(F.col(id_col).alias("id"), digest.alias("h"), text.alias("text"))
    # Labels and texts are dealt into the groups together: the only shuffle of the texts.
    dealt = (
        _possibly_in(named, chosen, total)
        .select(group, "id", "h", "text")
        .unionByName(chosen.select(group, "id", "y"), allowMissingColumns=True)
        .repartition(groups, "group")
    )
    texts = stored(
        spark,
        dealt.withColumn("labels", F.collect_set("y").over(Window.partitionBy("group", "id")))
        .where("h is not null")
        .select("group", "h", F.explode("labels").alias("y"), held_out.alias("held_out"), "text")
        .sortWithinPartitions("group", "h", "y"),
    )
    learning = texts.where(~F.col("held_out")).select("group", "y", "text")
    weights = _weights(ConvClassifier.new(seed))
    squares = np.full_like(weights, 1e-3)
    share = min(max(toxic / total, 1e-3), 1 - 1e-3)
    means = [F.avg(F.col(c)[i]) for c in ("w", "s") for i in range(DIMENSIONS)]
    for turn in range(rounds):
        learn = _learner(weights, squares, share, seed + turn, epochs)
        learned = learning.mapInArrow(learn, "row int, w array<float>, s array<float>")
        for row, *values in learned.groupBy("row").agg(*means).collect():
            weights[row], squares[row] = values[:DIMENSIONS], values[DIMENSIONS:]
    model = _model(weights)
    model.thresholds = _thresholds(model, texts.where("held_out") if total >= LEAST_TEXTS else texts)
    return model


def score_toxicity(
    docs: DataFrame, model: ConvClassifier, text_col: str = "text", into: str = "toxicity"
) -> DataFrame:
    """Append each whole text's toxicity from 0 to 1; 0.5 and above means toxic.

    Only the text is read. Missing and empty texts get the score of a text without words;
    every row is kept.
    """
    return map_texts(
        docs, text_col, f"`{into}` double", {into: lambda texts: [model.score(t) for t in texts]}
    )
