"""Token counts of whole texts under an existing tokenizer, computed in Arrow batches."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame

from funnel_kpi.llm.text import map_texts

GROUP_BYTES = 1 << 20
KNOWN_SEGMENTS = 400_000


class TokenCounter:
    """Counts tokens of texts by encoding each distinct segment between safe boundaries once.

    No vocabulary entry of a sentencepiece model spans "character, space", so a cut at a
    space that follows another character changes no token: the following segment gets its
    space back as the library's own text prefix. Tokenizer files in JSON form split words
    before merging, so a cut between an ASCII letter and a space before another letter is
    safe there and keeps the space. A text without such a place stays whole.
    """

    def __init__(self, kind: str, model: bytes):
        self.kind, self.model = kind, model
        self.cut = re.compile(
            r"(?<=[^ ]) (?!\Z)" if kind == "model" else r"(?<=[A-Za-z])(?= [A-Za-z])"
        )
        self.known: dict[str, int] = {}
        self.encoder = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "encoder": None}

    def _lengths(self, segments: list[str]) -> list[int]:
        if self.kind == "model":
            import sentencepiece

            if self.encoder is None:
                self.encoder = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            return [len(ids) for ids in self.encoder.encode(segments, num_threads=1)]
        from tokenizers import Tokenizer

        if self.encoder is None:
            self.encoder = Tokenizer.from_str(self.model.decode())
            self.encoder.no_truncation()
            self.encoder.no_padding()
        return [len(e.ids) for e in self.encoder.encode_batch(segments, add_special_tokens=False)]

    def _segments(self, text: str) -> list[str]:
        if self.kind == "model" and "  " not in text and text[:1] != " " and text[-1:] != " ":
            return text.split(" ")
        return self.cut.split(text)

    def _group(self, texts: list[str]) -> list[int]:
        parts = [self._segments(text) for text in texts]
        if len(self.known) > KNOWN_SEGMENTS:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known))
        self.known.update(zip(new, self._lengths(new)))
        return [sum(map(self.known.__getitem__, part)) for part in parts]

    def __call__(self, values: list[bytes | None]) -> list[int]:
        """Token counts, encoding groups of texts of about ``GROUP_BYTES`` at a time."""
        counts: list[int] = []
        group: list[str] = []
        held = 0
        for value in values:
            group.append((value or b"").decode())
            held += len(value or b"")
            if held >= GROUP_BYTES:
                counts += self._group(group)
                group, held = [], 0
        return counts + (self._group(group) if group else [])


def count_tokens(
    docs: DataFrame, tokenizer: str, text_col: str = "text", into: str = "n_tokens"
) -> DataFrame:
    """Append the number of tokens the tokenizer's library gives for each whole text.

    ``tokenizer`` is the path of a sentencepiece ``.model`` or a tokenizers ``.json`` file; it
    is read here once and sent to the tasks. No begin, end or other special token is added,
    nothing is truncated or padded. Missing and empty texts count 0; every row is kept.
    """
    with open(tokenizer, "rb") as file:
        counter = TokenCounter(os.path.splitext(tokenizer)[1].lstrip("."), file.read())
    return map_texts(docs, text_col, f"`{into}` long", {into: counter})
