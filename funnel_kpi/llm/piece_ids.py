"""Encode whole texts into the ids of a sentencepiece model, and decode ids back into text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from funnel_kpi.llm.text import map_texts, text_groups

MARK = "▁"  # stands for a space in the pieces of a model
KNOWN_CHUNKS = 400_000
PROBE = "a ﬁ  b "
END = None  # the table's key for the end id


class ChunkTable:
    """Ids of distinct chunks of text, each chunk encoded once.

    A chunk is a word with the spaces before it. Where no piece of the model holds a space mark
    after another character, a text's ids are those of its chunks in a row: the space that a
    cut takes away comes back as the mark the library puts before every text. Models that allow
    such pieces, or rewrite texts before encoding them, take each text as one chunk.
    """

    def __init__(self, model: bytes, end: bool):
        self.model, self.end = model, end
        self.library = None

    def __getstate__(self) -> dict:
        return {"model": self.model, "end": self.end, "library": None}

    def _open(self) -> None:
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        as_is = "".join(self.library.encode(PROBE, out_type=str)) == MARK + PROBE.replace(" ", MARK)
        divisible = as_is and not any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.cut = re.compile(rf"(?<=[^ {MARK}]) (?!\Z)" if divisible else r"(?!)")
        self._clear()

    def _clear(self) -> None:
        ends = [self.library.eos_id()] if self.end else []
        self.numbers: dict[str | None, int] = {END: 0}
        self.ids = np.array(ends, np.int32)
        self.starts, self.lengths = np.zeros(1, np.int64), np.array([len(ends)], np.int64)

    def _learn(self, chunks: list[str]) -> None:
        found = self.library.encode(chunks, num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.numbers.update(zip(chunks, range(len(self.numbers), len(self.numbers) + len(chunks))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32, lengths.sum()))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        if self.library is None:
            self._open()
        parts = [self.cut.split(text) for text in texts]
        if len(self.numbers) > KNOWN_CHUNKS:
            self._clear()
        new = set().union(*parts).difference(self.numbers)
        if new:
            self._learn(list(new))
        for part in parts:
            part.append(END)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        places = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), np.int64, sizes.sum())
        lengths = self.lengths[places]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[places] - ends + lengths, lengths) + np.arange(lengths.sum())]
        return ids, np.add.reduceat(lengths, np.cumsum(sizes) - sizes)

    def __call__(self, values: list[bytes | None]) -> pa.Array:
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for group in text_groups(values):
            found, lengths = self.encode([(v or b"").decode(errors="replace") for v in group])
            ids.append(found)
            counts.append(lengths)
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))


def encode_pieces(
    docs: DataFrame, model: str, end: bool = True, text_col: str = "text", into: str = "ids"
) -> DataFrame:
    """Append the array of ids that sentencepiece gives for each whole text.

    ``model`` is the path of a ``.model`` file; it is read here once and sent to the tasks. With
    ``end`` the model's end id closes every text; no begin id is added and nothing is sampled or
    cut off. A missing text is encoded like an empty one, bytes that are no UTF-8 as U+FFFD.
    Every row is kept; a column named ``into`` is replaced.
    """
    with open(model, "rb") as file:
        table = ChunkTable(file.read(), end)
    return map_texts(docs, text_col, f"`{into}` array<int>", {into: table})


def decode_pieces(df: DataFrame, model: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Append the text that sentencepiece decodes from each row's array of ids.

    Begin, end and other control ids leave no text. A missing array gives an empty text. Every
    row is kept; a column named ``into`` is replaced.
    """
    with open(model, "rb") as file:
        proto = file.read()
    kept = [c for c in df.columns if c != into]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        for batch in batches:
            column = batch.column(ids_col)
            texts = [library.decode(row.values.to_numpy().tolist()) if row.is_valid else "" for row in column]
            arrays = [*(batch.column(c) for c in kept), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, into])

    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(into, T.StringType())])
    return df.mapInArrow(decode, schema)
