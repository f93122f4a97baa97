"""Shuffle rows into shards by a keyed permutation of their global numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_kpi.llm.numbering import running_total
from funnel_kpi.llm.text import unused_name

ROUNDS = 4
CELL_ROWS = 4000


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit hash of whole numbers."""
    x = values + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """A one-to-one shuffle of 0 .. count-1, computable for any number by itself.

    A Feistel network shuffles the smallest even-bit range that holds ``count`` numbers; a
    result at or above ``count`` goes through the network again until it falls below, which
    keeps the shuffle one-to-one.
    """
    half = np.uint64(max(1, ((max(count, 2) - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [(seed * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % (1 << 64) for r in range(ROUNDS)]
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(count)]
    return out.astype(np.int64)


def assign_shards(
    docs: DataFrame, shards: int, order_by: list[str], seed: int = 0
) -> DataFrame:
    """Append ``position``, ``shard`` and ``slot`` of a reproducible full shuffle.

    Rows are numbered from 0 in an order fixed by the hash of ``order_by``, whatever the files
    or partitions; the permuted number is the position, which is dealt out as shard = position
    mod ``shards`` and slot = position div ``shards``. Shards differ by one row at most and
    slots have no gaps. ``order_by`` should tell rows apart: rows equal in all of it may swap
    places. Missing values are values like others; an empty table stays empty.
    """
    count = docs.count()

    @F.pandas_udf("long")
    def shuffled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permute(numbers.to_numpy(), count, seed))

    digest, one, number = (unused_name(docs, name) for name in ("hash", "one", "number"))
    hashed = docs.withColumns({digest: F.xxhash64(*order_by), one: F.lit(1).cast("long")})
    # Cells are cut from the leading bits, so that their number does not change the order.
    bits = max(1, (count // CELL_ROWS).bit_length())
    numbered = running_total(hashed, [], F.shiftright(digest, 64 - bits), [digest, *order_by], one, number)
    new = ("position", "shard", "slot")
    return (
        numbered.withColumn("position", shuffled(number))
        .withColumn("shard", (F.col("position") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("position") / shards).cast("long"))
        .select(*[c for c in docs.columns if c not in new], *new)
    )
