"""Shared text helpers: word boundaries, stop words, columns computed from text batches.

A *word* is a run of bytes outside ASCII white space (space, tab to carriage return), after
lower-casing A-Z only. ``bytes.lower`` and ``bytes.split`` follow exactly these rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Frequent function words per language, to tell running text from labels and to guess a language.
STOP_WORDS = {
    "en": "the of and to in is it that was for on are as with be by at this from or an not have",
    "de": "der die das und ist von mit den im ein eine nicht zu auf für sich dem des als auch es an",
    "fr": "le la les de des et est un une en que qui dans pour sur par du au pas ce il avec plus",
    "es": "el la los las de que y en un una es por con para del se no al lo su como más",
    "it": "il lo la gli le di che e un una in per con non sono del della si come più anche",
    "pt": "o a os as de que e do da em um uma para com não por mais dos como mas ao",
    "nl": "de het een en van in is dat op te zijn met voor niet aan er om ook als bij",
}

# ASCII characters other than letters and digits separate the terms of names and notices.
_TERM_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def words_of(value: bytes | None) -> list[bytes]:
    """Lower-cased words of UTF-8 text; none for a missing text."""
    return value.lower().split() if value else []


def terms_of(value: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return value.lower().translate(_TERM_TABLE).split() if value else []


def text_groups(values: list[bytes | None], size: int = 1 << 20) -> Iterator[list[bytes | None]]:
    """Texts in runs of about ``size`` bytes; a longer text is a run by itself or ends one."""
    group: list[bytes | None] = []
    held = 0
    for value in values:
        group.append(value)
        held += len(value or b"")
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; a missing id gives 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % modulus, F.lit(0))


def map_texts(
    df: DataFrame, text_col: str, schema: str, columns: dict[str, Callable[[list], list]]
) -> DataFrame:
    """Append columns computed from whole Arrow batches of one text column.

    ``columns`` maps each new column of ``schema`` to a function from the batch's UTF-8 texts
    (``bytes`` or ``None``) to values. A column of ``df`` with a new column's name is replaced.
    """
    added = T.StructType.fromDDL(schema)
    kept = [c for c in df.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).cast(pa.binary()).to_pylist()
            arrays = [batch.column(c) for c in kept]
            arrays += [pa.array(columns[f.name](texts), to_arrow_type(f.dataType)) for f in added]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *added.names])

    return df.mapInArrow(run, T.StructType([*(df.schema[c] for c in kept), *added]))
