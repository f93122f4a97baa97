"""Lexicon fingerprints: hashes of a text's characteristic terms under random sub-lexicons.

Only DataFrame expressions are used, so all work runs inside Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lexicon term stands in this share of the texts: neither function words nor one-off words.
LEAST_SHARE, MOST_SHARE = 0.001, 0.05
# Sub-lexicons keep a term with probability 1/4, 1/8, ... 1/512, so texts of any length have
# some that hold only one or two of their terms.
LEVELS, PER_LEVEL = 8, 6
SUBSETS = LEVELS * PER_LEVEL
_SPACE = r"[\x20\x09-\x0D]+"
# Stands for the text as a whole, so texts without any lexicon term keep a row.
_ALWAYS = ""


def distinct_terms(text_col: str) -> Column:
    """Distinct words of a text, A-Z lower-cased; includes an empty one at white space ends."""
    folded = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.split(folded, _SPACE))


def build_lexicon(
    docs: DataFrame,
    text_col: str = "text",
    least_share: float = LEAST_SHARE,
    most_share: float = MOST_SHARE,
) -> DataFrame:
    """``(term, subsets)``: terms within the band of document frequency over all texts.

    Bit k of ``subsets`` tells whether the k-th random sub-lexicon keeps the term. The band's
    lower end bounds the lexicon by the mean number of distinct terms in a text divided by
    ``least_share``, however many texts there are. A term needs at least two texts.
    """
    texts = docs.count()
    terms = docs.select(F.explode(distinct_terms(text_col)).alias("term")).where(F.col("term") != _ALWAYS)
    bits = [
        F.shiftleft(
            (F.pmod(F.xxhash64(F.lit(k), "term"), F.lit(4 << (k // PER_LEVEL))) == 0).cast("long"), k
        )
        for k in range(SUBSETS)
    ]
    subsets = bits[0]
    for bit in bits[1:]:
        subsets = subsets.bitwiseOR(bit)
    return (
        terms.groupBy("term")
        .agg(F.count("*").alias("texts"))
        .where(F.col("texts").between(max(2.0, least_share * texts), max(2.0, most_share * texts)))
        .select("term", subsets.alias("subsets"))
    )


def lexicon_fingerprints(
    texts: DataFrame, lexicon: DataFrame, keys: list[str], text_col: str = "text", carried: Sequence[str] = ()
) -> DataFrame:
    """``keys``, ``carried`` and ``fingerprint``, one 32-bit hash per sub-lexicon, for every whole text.

    Each hash covers the sorted distinct terms that a text shares with a sub-lexicon; it is
    NULL where they share none. A text without a term in any of them is hashed as a whole, so equal
    texts always have equal fingerprints and unrelated ones differ. Missing texts count as
    empty. ``keys`` must tell texts apart; rows already partitioned by some of them stay put.

    Every term of a text is sorted together with ``keys``, so these should be few and short. Other
    columns belong in ``carried``: they go with one row of each text.
    """
    whole_text = F.struct(F.hash(F.coalesce(text_col, F.lit(""))).alias("_whole"), *carried)
    words = texts.withColumn(
        "_term",
        F.explode(F.array_union(F.coalesce(distinct_terms(text_col), F.array()), F.array(F.lit(_ALWAYS)))),
    ).select(*keys, F.when(F.col("_term") == _ALWAYS, whole_text).alias("_text"), F.col("_term").alias("term"))
    always = lexicon.sparkSession.range(1).select(F.lit(_ALWAYS).alias("term"), F.lit(0).cast("long").alias("subsets"))
    found = words.join(F.broadcast(lexicon.unionByName(always)), "term")
    grouped = found.groupBy(*keys).agg(
        F.first("_text", ignorenulls=True).alias("_text"),
        F.sort_array(F.collect_list(F.struct("term", "subsets"))).alias("_terms"),
    )

    # Few terms are in any sub-lexicon of a sparse level: each level's are picked out first.
    levels = grouped.select(
        *keys,
        "_text",
        *[_kept_terms("_terms", ((1 << PER_LEVEL) - 1) << (v * PER_LEVEL)).alias(f"_{v}") for v in range(LEVELS)],
    )

    own = F.array(*[_kept_terms(f"_{k // PER_LEVEL}", 1 << k) for k in range(SUBSETS)])
    hashes = F.transform(own, lambda terms: F.when(F.size(terms) > 0, F.hash(terms["term"])))
    whole = F.array_repeat(F.col("_text")["_whole"], SUBSETS)
    held = F.exists("_hashes", lambda h: h.isNotNull())
    return levels.select(*keys, "_text", hashes.alias("_hashes")).select(
        *keys,
        *[F.col("_text")[c].alias(c) for c in carried],
        F.when(held, F.col("_hashes")).otherwise(whole).alias("fingerprint"),
    )


def _kept_terms(terms: str, subsets: int) -> Column:
    """The ``terms`` that any of the sub-lexicons, given as bits, keeps."""
    return F.filter(terms, lambda t: t["subsets"].bitwiseAND(F.lit(subsets)) != 0)


def likeness(a: str, b: str) -> Column:
    """How much two texts share, from 0 to 1, by the sub-lexicons in which either has a term.

    It is the weight of the equal hashes among them. A sub-lexicon that keeps half as many terms
    weighs twice as much: where only one term of both texts is left, hashes are equal as often as
    the texts share terms, while a hash of many terms changes with any of them.
    """
    weights = F.array(*[F.lit(float(1 << (k // PER_LEVEL))) for k in range(SUBSETS)])

    def weight(marks: Column) -> Column:
        counted = F.zip_with(marks, weights, lambda mark, w: F.when(mark, w).otherwise(0.0))
        return F.aggregate(counted, F.lit(0.0), lambda total, w: total + w)

    same = weight(F.zip_with(a, b, lambda x, y: x == y))
    either = weight(F.zip_with(a, b, lambda x, y: F.coalesce(x, y).isNotNull()))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.coalesce(F.try_divide(same, either), F.lit(0.0)))


def fingerprint_text(fingerprint: str) -> Column:
    """The hashes as hexadecimal text, eight digits each; dashes where there is none."""
    digits = F.transform(
        fingerprint,
        lambda h: F.coalesce(F.lpad(F.lower(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0"), F.lit("-" * 8)),
    )
    return F.array_join(digits, "")
