"""Draw the documents that resemble a target collection, by importance weights of hashed n-grams.

Every run of up to ``words`` consecutive words falls into the bucket given by its CRC-32. How much
more often a bucket occurs in the target than in all documents is its gain; a document's weight is
the mean gain of its n-grams. Noise added to the weights makes the highest scores a random draw in
which a document's odds follow its weight.

A document is scanned once, with its words separated by single spaces, and the running CRC is kept
where words begin and end. The CRC of any n-gram follows from the two values at its ends: the
earlier one, moved on by the n-gram's length with linear steps over GF(2), cancels out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.llm.numbering import number_rows
from funnel_kpi.llm.text import map_texts, terms_of, text_groups, unused_name

POLYNOMIAL = 0xEDB88320  # CRC-32, lowest bit first
LENGTH_BITS = 40


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear step over GF(2), given by its values for each of a CRC's four bytes."""
    out = table[0][crcs & 0xFF]
    for k in (1, 2, 3):
        out = out ^ table[k][(crcs >> np.uint32(8 * k)) & 0xFF]
    return out


def _zero_byte_steps() -> list[np.ndarray]:
    """Steps that move a CRC past 1, 2, 4, ... zero bytes."""
    values = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
    step = values
    for _ in range(8):
        step = (step >> np.uint32(1)) ^ (step & np.uint32(1)) * np.uint32(POLYNOMIAL)
    steps = [step]
    while len(steps) < LENGTH_BITS:
        steps.append(_apply(steps[-1], steps[-1]))
    return steps


STEPS = _zero_byte_steps()
SPACE_CRC = np.uint32(zlib.crc32(b" "))


def move_on(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC as it stands after as many more zero bytes as ``lengths`` says."""
    out = crcs.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero(lengths >> bit & 1)
        out[rows] = _apply(STEPS[bit], out[rows])
    return out


def ngram_crcs(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``words`` words, the text it belongs to, and words per text."""
    running: list[int] = []
    ends: list[int] = []
    counts = []
    crc32 = zlib.crc32
    for text in texts:
        terms = terms_of(text)
        crc = at = 0
        for term in terms:
            crc = crc32(term, crc)
            running.append(crc)
            at += len(term) + 1
            ends.append(at)
            crc = crc32(b" ", crc)
        counts.append(len(terms))
    after, end = np.array(running, np.uint32), np.array(ends, np.int64)
    n_words = np.array(counts, np.int64)
    owner = np.repeat(np.arange(len(texts)), n_words)
    first = np.cumsum(n_words)[n_words > 0] - n_words[n_words > 0]
    before, begin = np.zeros_like(after), np.zeros_like(end)
    before[1:] = _apply(STEPS[0], after[:-1]) ^ SPACE_CRC
    begin[1:] = end[:-1]
    before[first], begin[first] = 0, 0
    crcs, owners = [], []
    for n in range(words):
        start = np.arange(max(len(owner) - n, 0))
        start = start[owner[start] == owner[start + n]]
        crcs.append(after[start + n] ^ move_on(before[start], end[start + n] - 1 - begin[start]))
        owners.append(owner[start])
    return np.concatenate(crcs), np.concatenate(owners), n_words


def bucket_counts(docs: DataFrame, text_col: str, words: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for group in text_groups(batch.column(0).cast(pa.binary()).to_pylist()):
                total += np.bincount(ngram_crcs(group, words)[0] % buckets, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    counted = docs.select(text_col).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """1,000 times the log of how much more often the target has a bucket, one added to each count."""
    size, t_all, s_all = len(source), int(target.sum()), int(source.sum())
    ratios = (
        float((t + 1) * (s_all + size)) / float((s + 1) * (t_all + size))
        for t, s in zip(target.tolist(), source.tolist())
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh_by_target(
    docs: DataFrame, target: DataFrame, words: int = 2, buckets: int = 10_000, text_col: str = "text"
) -> DataFrame:
    """Append ``n_words``, ``n_features`` (n-grams) and ``weight`` to every document.

    Both tables have a text column ``text_col``; all their whole texts are counted. ``weight`` is
    the mean gain of the document's n-grams, rounded down, and 0 without any. Missing texts have
    no words. Only the counts of the ``buckets`` pass through the driver. Every row and all other
    columns are kept; columns with the three new names are replaced.
    """
    gains = bucket_gains(
        bucket_counts(target, text_col, words, buckets), bucket_counts(docs, text_col, words, buckets)
    )

    def weigh(texts: list[bytes | None]) -> list[dict]:
        rows = []
        for group in text_groups(texts):
            crcs, owner, n_words = ngram_crcs(group, words)
            features = np.bincount(owner, minlength=len(group))
            order = np.argsort(owner, kind="stable")
            sums = np.concatenate(([0], np.cumsum(gains[crcs[order] % buckets])))
            ends = np.cumsum(features)
            weights = (sums[ends] - sums[ends - features]) // np.maximum(features, 1)
            rows += [
                {"n_words": n, "n_features": f, "weight": w}
                for n, f, w in zip(n_words.tolist(), features.tolist(), weights.tolist())
            ]
        return rows

    new = ["n_words", "n_features", "weight"]
    rest = docs.drop(*new)
    found = unused_name(rest, "found")
    weighed = map_texts(
        rest, text_col, f"`{found}` struct<n_words:long, n_features:long, weight:long>", {found: weigh}
    )
    return weighed.select(*rest.columns, *[F.col(f"`{found}`.{c}").alias(c) for c in new])


def draw_by_weight(
    spark: SparkSession,
    docs: DataFrame,
    percent: int,
    eligible: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Append ``score`` (``weight`` plus noise fixed by seed and id) and ``rank`` among the drawn.

    ``percent`` of the eligible rows are drawn, rounded down: those with the highest scores, ties
    to the smaller id. ``rank`` counts from 1 and is NULL for all others. A row without an id has
    noise of its own kind, and repeated rows compete one by one. The same rows give the same draw
    however they are stored. To keep only the drawn documents, filter on ``rank``.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.ln(-F.ln(share))).cast("long")
    flag = unused_name(docs, "eligible")
    scored = docs.withColumns(
        {
            "score": F.col("weight") + noise,
            flag: F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False)),
        }
    )
    place = unused_name(scored, "place")
    order = [F.col(flag).desc(), F.col("score").desc(), F.col(id_col).asc_nulls_last()]
    placed = number_rows(spark, scored, order, place)
    drawn = placed.where(F.col(flag)).count() * percent // 100
    return placed.withColumn("rank", F.when(F.col(place) < drawn, F.col(place) + 1)).drop(flag, place)
