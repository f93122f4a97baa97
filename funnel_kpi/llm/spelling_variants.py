"""Group the spellings of a word: find all words one edit apart and follow each to its usual form.

A word is a point: how often it has each letter. One inserted, deleted or replaced letter moves
the point by at most one step up and one step down, so words one edit apart lie close together. K-d
trees, one for the words of each length, cut this space into boxes; a word is compared only with
words of its own and the next length in boxes that such an edit can reach. What remains is
confirmed letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.sources.tables import stored

AXES = 64  # letters share an axis where their code points agree modulo this; distances only shrink
FLUSH_WORDS = 400_000
SAMPLE_WORDS = 100_000  # words that decide where the outer trees cut; any cuts give the same result
CELL_WORDS = 12_000
LEAF_WORDS = 24
BLOCK = 4_000_000


def count_letter_words(docs: DataFrame, text_col: str = "text", min_letters: int = 1) -> DataFrame:
    """``(word, n)``: runs of Latin letters in all whole texts, A-Z lower-cased, with their number."""

    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(words.findall((text or b"").lower().decode(errors="replace")))
                if len(seen) > FLUSH_WORDS:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and each word's length."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.fromiter(map(len, words), np.int64, len(words))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts per word, 255 at most."""
    codes, lengths = letter_codes(words)
    cells = np.repeat(np.arange(len(words)) * AXES, lengths) + codes % AXES
    counts = np.bincount(cells, minlength=len(words) * AXES)
    return np.minimum(counts, 255).astype(np.uint8).reshape(len(words), AXES)


class LetterTree:
    """K-d tree over letter counts; its leaves are numbered boxes that cover the whole space."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves = 0
        self.root = self._grow(points, leaf_size)

    def _grow(self, points: np.ndarray, leaf_size: int):
        """A leaf's number, or ``(axis, cut, low, high)``: up to ``cut`` low, above it high."""
        if len(points) > leaf_size:
            cuts = [(abs(2 * np.count_nonzero(points <= c, axis=0) - len(points)), c) for c in (0, 1, 2)]
            uneven, cut, axis = min((int(u.min()), c, int(u.argmin())) for u, c in cuts)
            if uneven < len(points):
                low = points[:, axis] <= cut
                return axis, cut, self._grow(points[low], leaf_size), self._grow(points[~low], leaf_size)
        self.leaves += 1
        return self.leaves - 1

    def reach(self, points: np.ndarray, down: int, up: int) -> Iterator[tuple[int, np.ndarray]]:
        """Per leaf, the rows of ``points`` that get into its box by so many steps down and up."""
        rows = np.arange(len(points))
        none = np.zeros(len(points), np.int64)
        todo = [(self.root, rows, none, none, {})]
        while todo:
            node, rows, downs, ups, box = todo.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            axis, cut, low, high = node
            least, most = box.get(axis, (0, 1 << 30))
            own = points[rows, axis].astype(np.int64)
            lower = downs + np.maximum(own - cut, 0) - np.maximum(own - most, 0)
            upper = ups + np.maximum(cut + 1 - own, 0) - np.maximum(least - own, 0)
            near, far = lower <= down, upper <= up
            todo.append((low, rows[near], lower[near], ups[near], box | {axis: (least, cut)}))
            todo.append((high, rows[far], downs[far], upper[far], box | {axis: (cut + 1, most)}))


def one_edit_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether two words, given as rows of letters, differ by exactly one edit.

    Rows have equal length, or ``longer`` has one letter more.
    """
    size = shorter.shape[1]
    if longer.shape[1] == size:
        return np.count_nonzero(shorter != longer, axis=1) == 1
    same_start = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= size


def near_pairs(points: list[str], queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all ``(query, point)`` one edit apart; points have the queries' length or one more."""
    grown = len(points[0]) - len(queries[0])
    counts, asked = letter_counts(points), letter_counts(queries)
    tree = LetterTree(counts, LEAF_WORDS)
    held = [np.zeros(0, np.int64)] * tree.leaves
    for leaf, rows in tree.reach(counts, 0, 0):
        held[leaf] = rows
    axes = np.uint64(1) << np.arange(AXES, dtype=np.uint64)
    own, other = ((c > 0).astype(np.uint64) @ axes for c in (counts, asked))
    spelled = letter_codes(points)[0].reshape(len(points), -1)
    wanted = letter_codes(queries)[0].reshape(len(queries), -1)
    found = []
    for leaf, rows in tree.reach(asked, 1 - grown, 1):
        block = max(1, BLOCK // max(len(held[leaf]), 1))
        for start in range(0, len(rows), block):
            some = rows[start : start + block]
            q, p = np.nonzero(np.bitwise_count(other[some][:, None] ^ own[held[leaf]]) <= 2 - grown)
            q, p = some[q], held[leaf][p]
            apart = np.abs(asked[q].astype(np.int16) - counts[p]).sum(axis=1) <= 2 - grown
            q, p = q[apart], p[apart]
            right = one_edit_apart(wanted[q], spelled[p])
            found.append((q[right], p[right]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def _outer_trees(words: DataFrame) -> dict[int, LetterTree]:
    """A tree per word length whose boxes hold about ``CELL_WORDS`` words each."""
    sizes = dict(words.groupBy("length").count().collect())  # one row per word length
    sample = words.orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).select("word", "length")
    drawn: dict[int, list[str]] = {length: [] for length in sizes}
    for word, length in sample.collect():
        drawn[length].append(word)
    return {
        length: LetterTree(letter_counts(some), max(1, len(some) * CELL_WORDS // sizes[length]))
        for length, some in drawn.items()
    }


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every ordered pair of words exactly one edit apart.

    ``words`` holds distinct words with their number ``n``. A box with more words than planned is
    shared out, so no task holds more than a few thousand words and those that may be near them.
    """
    words = words.select("word", "n", F.char_length("word").alias("length"))
    trees = spark.sparkContext.broadcast(_outer_trees(words))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for the word's own box and one for each box where near words may lie."""
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for length in np.unique(lengths).tolist():
                of_length = np.flatnonzero(lengths == length)
                counts = letter_counts(batch.column(0).take(pa.array(of_length)).to_pylist())
                for tree, down, up, point in (
                    (length, 0, 0, True), (length, 1, 1, False), (length + 1, 0, 1, False)
                ):
                    if tree not in trees.value:
                        continue
                    for cell, rows in trees.value[tree].reach(counts, down, up):
                        part = batch.select(["word", "n"]).take(pa.array(of_length[rows]))
                        fixed = [pa.array([v] * len(rows), t) for v, t in (
                            (tree, pa.int32()), (cell, pa.int32()), (length, pa.int32()), (point, pa.bool_())
                        )]
                        yield pa.RecordBatch.from_arrays(
                            [*part.columns, *fixed], names=["word", "n", "tree", "cell", "length", "point"]
                        )

    placed = stored(
        spark,
        words.mapInArrow(place, "word string, n long, tree int, cell int, length int, point boolean"),
    )
    sizes = placed.where("point").groupBy("tree", "cell").agg(
        F.ceil(F.count("*") / (2 * CELL_WORDS)).cast("int").alias("parts")
    )
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    one = F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    dealt = placed.join(sizes, ["tree", "cell"]).withColumn(
        "part", F.explode(F.when(F.col("point"), one).otherwise(everywhere))
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        points = group[group.point]
        out = []
        for length, queries in group[~group.point].groupby("length"):
            q, p = near_pairs(points.word.tolist(), queries.word.tolist())
            pairs = pd.DataFrame(
                {
                    "word": queries.word.to_numpy()[q], "n": queries.n.to_numpy()[q],
                    "near": points.word.to_numpy()[p], "near_n": points.n.to_numpy()[p],
                }
            )
            out.append(pairs)
            if length < points.length.iloc[0]:
                out.append(pairs.set_axis(["near", "near_n", "word", "n"], axis=1)[pairs.columns])
        return pd.concat(out)

    return dealt.groupBy("tree", "cell", "part").applyInPandas(
        search, "word string, n long, near string, near_n long"
    )


def spelling_forms(
    spark: SparkSession,
    docs: DataFrame,
    min_letters: int = 6,
    min_count: int = 5,
    ratio: int = 5,
    text_col: str = "text",
) -> DataFrame:
    """Every frequent word of the texts with its usual form and the root its forms lead to.

    Words are runs of Latin letters, A-Z lower-cased, with at least ``min_letters`` letters and
    ``min_count`` occurrences ``n`` in all whole texts. ``n_near`` counts the words one edit away.
    ``form`` is the most frequent of these (ties: the first in code-point order) if it occurs at
    least ``ratio`` times as often (``form_n``), else NULL. ``root`` follows forms to the last and
    is the word itself where there is none. Missing texts have no words; other columns of
    ``docs`` don't matter; repeated rows count again. ``ratio`` must be 2 or more.
    """
    if ratio < 2:
        raise ValueError("forms can only be followed to an end if each is more frequent than the last")
    counts = stored(spark, count_letter_words(docs, text_col, min_letters).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(spark, counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= F.col("n") * ratio
    forms = stored(
        spark,
        counts.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
    )
    # Each round doubles how far a word sees along its forms; counts rise on the way, so it ends.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        seen = stored(spark, roots.join(further, "root", "left").select("word", "root", "next"))
        roots = seen.select("word", F.coalesce("next", "root").alias("root"))
        if seen.where("next IS NOT NULL").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
