"""Find benchmark passages in documents with spaced-seed hashes that tolerate changed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from funnel_kpi.llm.text import words_of

# Each mask reads the word positions marked 1 in a window and ignores the others. Wherever up
# to a fifth of an item's words are changed, at least one mask still fits between them: this
# holds for 6 to 19 words, and longer items have a part of 10 to 19 words of which it is true.
SEED_MASKS = ("11111", "101111", "110111", "111011", "111101", "1100111")
SHORT_ITEM = 6  # items with fewer words count only where all of them stand
BLOCK_WORDS = 1_000_000
TABLE_BITS = 22
GROUP_WORDS = 500_000
PAIR_WORDS = 2_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MATCH, MISMATCH = 1, -3

HIT_FIELDS = "item_id long, doc_start long, span long, matched long, item_words long"


def word_hashes(value: bytes | None) -> np.ndarray:
    words = words_of(value)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the marked words at every window start; empty for texts below the mask's span."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, int(mask, 2), np.uint64)
    for i, bit in enumerate(mask):
        if bit == "1":
            out *= MULTIPLIER
            out += words[i : i + n]
    return out


def run_starts(hashes: np.ndarray) -> np.ndarray:
    """Where a hash differs from the one before it."""
    return np.concatenate((np.ones(min(len(hashes), 1), bool), hashes[1:] != hashes[:-1]))


class BenchmarkIndex:
    """Seeds of one bounded block of benchmark items, as sorted arrays.

    Where a word repeats, many seeds in a row are equal. A place within such a run needs to meet
    only the first seed of an item's run: the others lay the item where its neighbour has.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = [item for item, _ in items]
        self.words = [words for _, words in items]
        seeds, owners, offsets, firsts = [], [], [], []
        self.masks = list(SEED_MASKS)
        for k, words in enumerate(self.words):
            whole = "1" * len(words)
            if len(words) < SHORT_ITEM and whole not in self.masks:
                self.masks.append(whole)
            for mask in [whole] if len(words) < SHORT_ITEM else SEED_MASKS:
                h = seed_hashes(words, mask)
                seeds.append(h)
                firsts.append(run_starts(h))
                owners.append(np.full(len(h), k, np.int32))
                offsets.append(np.arange(len(h), dtype=np.int32))
        self.sizes = np.array([len(words) for words in self.words], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.flat = np.concatenate(self.words) if items else np.empty(0, np.uint64)
        joined = np.concatenate(seeds) if seeds else np.empty(0, np.uint64)
        order = np.argsort(joined, kind="stable")
        self.seeds = joined[order]
        self.owners = np.concatenate(owners)[order] if seeds else np.empty(0, np.int32)
        self.offsets = np.concatenate(offsets)[order] if seeds else np.empty(0, np.int32)
        self.firsts = np.flatnonzero(np.concatenate(firsts)[order]) if seeds else np.empty(0, np.int64)
        self.first_seeds = self.seeds[self.firsts]
        self.present = np.zeros(1 << TABLE_BITS, bool)
        self.present[self.seeds >> np.uint64(64 - TABLE_BITS)] = True

    def _places(self, words: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of ``words`` and of the seeds whose hashes agree, in bounded portions.

        ``begins`` holds the first position of every text.
        """
        every = np.arange(len(self.seeds))
        for mask in self.masks:
            h = seed_hashes(words, mask)
            new = run_starts(h)
            new[begins[begins < len(h)]] = True
            hit = self.present[h >> np.uint64(64 - TABLE_BITS)]
            for at, seeds, numbers in (
                (np.flatnonzero(hit & new), self.seeds, every),
                (np.flatnonzero(hit & ~new), self.first_seeds, self.firsts),
            ):
                first = np.searchsorted(seeds, h[at], "left")
                count = np.searchsorted(seeds, h[at], "right") - first
                ends = np.cumsum(count)
                low = 0
                while low < len(at):
                    done = ends[low] - count[low]
                    high = max(low + 1, int(np.searchsorted(ends, done + PAIR_WORDS, "right")))
                    n = count[low:high]
                    step = np.arange(n.sum()) - np.repeat(ends[low:high] - n - done, n)
                    yield np.repeat(at[low:high], n), numbers[np.repeat(first[low:high], n) + step]
                    low = high

    def _best(self, words: np.ndarray, k: int, start: int) -> tuple[int, int, int, int, int]:
        """Where item ``k``, laid over ``words`` from position ``start``, agrees with them.

        That is from its first to its last equal word if four fifths of the item are equal, else
        the best-scoring stretch.
        """
        item = self.words[k]
        a, b = max(0, -start), min(len(item), len(words) - start)
        equal = item[a:b] == words[start + a : start + b]
        places = np.flatnonzero(equal)
        if 5 * len(places) >= 4 * len(item):
            begin, end = int(places[0]), int(places[-1]) + 1
        else:
            total = np.concatenate(([0], np.cumsum(np.where(equal, MATCH, MISMATCH))))
            gain = total - np.minimum.accumulate(total)
            end = int(gain.argmax())
            begin = int(total[: end + 1].argmin())
        matched = int(equal[begin:end].sum())
        return self.ids[k], start + a + begin, end - begin, matched, len(item)

    def _equal_words(self, text: np.ndarray, k: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Equal words per pair of ``size`` words of ``text`` and the items, from ``start`` and ``k``."""
        ends = np.cumsum(size)
        out = np.zeros(len(size), np.int64)
        low = 0
        while low < len(size):
            done = ends[low] - size[low]
            high = max(low + 1, int(np.searchsorted(ends, done + PAIR_WORDS, "right")))
            part = slice(low, high)
            pair = np.repeat(np.arange(high - low), size[part])
            step = np.arange(len(pair)) - (ends[part] - size[part] - done)[pair]
            equal = text[start[part][pair] + step] == self.flat[k[part][pair] + step]
            out[part] = np.bincount(pair[equal], minlength=high - low)
            low = high
        return out

    def _overlaps(self, texts: list[np.ndarray], min_words: int) -> list[list[tuple]]:
        out: list[dict] = [{} for _ in texts]
        sizes = np.array([len(words) for words in texts], np.int64)
        ends = np.cumsum(sizes)
        joined = np.concatenate(texts)
        # An item laid over a text is one number: the item, then where it begins on a line that
        # holds the texts one after another with room for an item before each.
        room = int(self.sizes.max(initial=0))
        begins = ends - sizes + np.arange(len(texts)) * room
        line = int(ends[-1]) + len(texts) * room
        laid = [np.zeros(0, np.int64)]
        for places, seeds in self._places(joined, ends - sizes):
            owner = np.searchsorted(ends, places, "right")
            start = places + owner * room - self.offsets[seeds] + room
            laid.append(np.unique(self.owners[seeds].astype(np.int64) * line + start))
        k, start = np.divmod(np.unique(np.concatenate(laid)), line)
        i = np.searchsorted(begins, start - 1, "right") - 1
        at = start - room - begins[i]
        found = np.column_stack([i, k, at])
        low = np.maximum(0, -at)
        size = np.minimum(self.sizes[k], sizes[i] - at) - low
        equal = self._equal_words(joined, self.begins[k] + low, (ends - sizes)[i] + at + low, size)
        least = np.minimum(min_words, -(-4 * self.sizes[k] // 5))
        least = np.where(self.sizes[k] < SHORT_ITEM, self.sizes[k], least)
        rows = np.column_stack([found, least, equal])[equal >= least]
        # The most promising place of an item comes first; equal words bound what a place can match.
        for i, k, at, least, equal in rows[np.lexsort((rows[:, 2], -rows[:, 4]))].tolist():
            held, place = out[i].get(k, (None, 0))
            if held and (equal, -at) < (held[3], -place):
                continue
            hit = self._best(texts[i], k, at)
            if hit[3] >= least and (not held or (hit[3], -at) > (held[3], -place)):
                out[i][k] = hit, at
        return [sorted(hit for hit, _ in hits.values()) for hits in out]

    def overlaps(self, texts: list[bytes | None], min_words: int) -> list[list[tuple]]:
        """Per text, the best overlap with each item: ``(item, start, span, matched, item words)``.

        An item laid over a text counts if four fifths of its words are equal, wherever the
        others stand. Of an item copied in part, an equal word scores 1 and a changed one -3, and
        the best-scoring stretch counts if it has ``min_words`` equal words.
        """
        out: list[list[tuple]] = []
        group: list[np.ndarray] = []
        held = 0
        for text in texts:
            group.append(word_hashes(text))
            held += len(group[-1])
            if held >= GROUP_WORDS:
                out += self._overlaps(group, min_words)
                group, held = [], 0
        return out + (self._overlaps(group, min_words) if group else [])


def benchmark_blocks(
    benchmark: DataFrame, item_col: str, text_col: str, min_item_words: int, block_words: int = BLOCK_WORDS
) -> Iterator[BenchmarkIndex]:
    """Indexes over consecutive blocks of items, each of about ``block_words`` words at most."""
    block: list[tuple[int, np.ndarray]] = []
    held = 0
    for item, text in benchmark.select(item_col, text_col).toLocalIterator():
        words = word_hashes(text.encode() if text else None)
        if len(words) < max(min_item_words, 1):
            continue
        if block and held + len(words) > block_words:
            yield BenchmarkIndex(block)
            block, held = [], 0
        block.append((item, words))
        held += len(words)
    if block:
        yield BenchmarkIndex(block)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    min_words: int = 13,
    min_item_words: int = SHORT_ITEM,
) -> DataFrame:
    """Benchmark passages in whole documents, tolerating substituted words.

    One row per document row and item found: the columns of ``docs`` other than its text, then
    ``item_id``, ``doc_start`` (word position), ``span``, ``matched`` (equal words in the span)
    and ``item_words``. Documents only pass by, they are never shuffled. The benchmark is sent
    to the tasks in blocks of bounded size, one pass over the documents each. Items under
    ``min_item_words`` words are not searched, as so few words stand in many unrelated texts;
    with a lower bound, items under six words are found where all their words stand. Missing
    texts hold no words.
    """
    sc = docs.sparkSession.sparkContext
    hit_type = T.StructType.fromDDL(HIT_FIELDS)
    kept = [c for c in docs.columns if c != text_col and c not in hit_type.names]
    schema = T.StructType([*(docs.schema[c] for c in kept), *hit_type])
    result = docs.sparkSession.createDataFrame([], schema)
    for index in benchmark_blocks(benchmark, item_col, "text", min_item_words):
        shared = sc.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, hits = [], []
                texts = batch.column(text_col).cast(pa.binary()).to_pylist()
                for i, found in enumerate(shared.value.overlaps(texts, min_words)):
                    rows += [i] * len(found)
                    hits += found
                taken = pa.array(rows, pa.int64())
                columns = [batch.column(c).take(taken) for c in kept]
                columns += [
                    pa.array([hit[j] for hit in hits], pa.int64()) for j in range(len(hit_type))
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        result = result.unionByName(docs.select(*kept, text_col).mapInArrow(search, schema))
    return result


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    min_words: int = 13,
    min_item_words: int = SHORT_ITEM,
) -> DataFrame:
    """Documents without any benchmark passage, their columns and other rows unchanged."""
    sc = docs.sparkSession.sparkContext
    for index in benchmark_blocks(benchmark, "item_id", "text", min_item_words):
        shared = sc.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(text_col).cast(pa.binary()).to_pylist()
                found = shared.value.overlaps(texts, min_words)
                yield batch.filter(pa.array([not hits for hits in found], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
