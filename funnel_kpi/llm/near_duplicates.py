"""Near-duplicate documents: MinHash signatures joined through an inverted index of their coordinates."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnel_kpi.llm.text import map_texts, words_of
from funnel_kpi.operators.graph import connected_components
from funnel_kpi.sources.tables import stored

# Texts meet where all coordinates of a band agree. One coordinate is often a common phrase, which
# ever more texts share as a corpus grows; six at once rarely are. Two texts at similarity 0.8
# agree in none of the 38 bands once in 100,000 pairs.
BANDS = 38
BAND_WIDTH = 6
# The first coordinates are kept to compare texts that meet. Two texts at similarity 0.8 agree in
# fewer than 25 of the 48 once in 100,000 pairs.
COORDINATES = 48
MATCHES = 25
LEADER_ROUNDS = 2
SHORT_LIST = 32
BLOCK_NODES = 256

_RNG = np.random.default_rng(20240501)
_MULTIPLIERS = _RNG.integers(1, 1 << 31, BANDS * BAND_WIDTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_KEYS = _RNG.integers(1, 1 << 63, (BANDS, BAND_WIDTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 128


def shingle_set(value: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    words = words_of(value)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out + hashes[i : len(hashes) - size + 1 + i]) * _MIX
        out ^= out >> np.uint64(32)
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of every coordinate's hash over the set."""
    values = shingles.astype(np.uint32)
    low = np.full(len(_MULTIPLIERS), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _BLOCK):
        hashes = values[start : start + _BLOCK, None] * _MULTIPLIERS
        np.minimum(low, hashes.min(axis=0), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One number for each band of a signature; equal where all coordinates of the band are."""
    return (low.reshape(BANDS, BAND_WIDTH) * _BAND_KEYS).sum(axis=1, dtype=np.uint64).view(np.int64)


def _describe(size: int):
    def describe(texts: list[bytes | None]) -> list[dict]:
        out = []
        for text in texts:
            shingles = shingle_set(text, size)
            if not len(shingles):
                out.append({"n_shingles": 0})
                continue
            low = signature(shingles)
            out.append(
                {
                    "n_shingles": len(shingles),
                    "class": xxhash.xxh3_128_digest(shingles.tobytes()),
                    "signature": low[:COORDINATES].view(np.int32),
                    "bands": band_keys(low),
                }
            )
        return out

    return describe


def _matches(a: Column | str, b: Column | str) -> Column:
    """Number of coordinates in which two signatures agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))


def _postings(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """``(list, node)``: the texts that share each band; bands that no other text has are left out."""
    posted = nodes.select("node", F.explode("bands").alias("list"))
    shared = posted.withColumn("texts", F.count("*").over(Window.partitionBy("list"))).where("texts > 1")
    return stored(spark, shared.select("list", "node"))


def _leader_pairs(met: DataFrame) -> DataFrame:
    """``(u, v)``: each node with the leader of another group that it meets on most lists."""
    return (
        met.where(F.col("component") != F.col("first.component"))
        .groupBy(F.col("node").alias("u"), F.col("first.node").alias("v"))
        .agg(F.count("*").alias("n"))
        .groupBy("u")
        .agg(F.max_by("v", "n").alias("v"))
    )


def _short_list_pairs(spark: SparkSession, met: DataFrame) -> DataFrame:
    """``(u, v)``: all nodes of different groups that meet on a list of at most ``SHORT_LIST``."""
    short = stored(spark, met.where(F.col("length") <= SHORT_LIST).select("list", "node", "component"))
    other = short.select("list", F.col("node").alias("v"), F.col("component").alias("component2"))
    return (
        short.join(other, "list")
        .where((F.col("node") < F.col("v")) & (F.col("component") != F.col("component2")))
        .select(F.col("node").alias("u"), "v")
        .distinct()
    )


def _agreeing(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs ``(u, v)`` whose signatures agree in enough coordinates."""
    left = signatures.select(F.col("node").alias("u"), F.col("signature").alias("a"))
    right = signatures.select(F.col("node").alias("v"), F.col("signature").alias("b"))
    near = pairs.join(left, "u").join(right, "v").where(_matches("a", "b") >= MATCHES)
    return near.select("u", "v")


def _shingle_sets(spark: SparkSession, texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``(node, shingles)`` of the distinct ``nodes``, from their whole ``texts(id, text)``."""
    nodes = stored(spark, nodes)  # Spark then knows their size and need not shuffle every text
    wanted = texts.join(nodes, texts["id"] == nodes["node"]).select("node", "text")
    sets = map_texts(
        wanted,
        "text",
        "shingles array<long>",
        {"shingles": lambda batch: [shingle_set(text, size).view(np.int64) for text in batch]},
    )
    return stored(spark, sets.select("node", "shingles").dropDuplicates(["node"]))


def _confirmed(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(u, v)`` whose whole sets are similar."""
    left = sets.select(F.col("node").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("node").alias("v"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (
        near.join(left, "u")
        .join(right, "v")
        .where(100 * common >= percent * (F.size("a") + F.size("b") - common))
        .select("u", "v")
    )


def near_duplicate_groups(
    spark: SparkSession,
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents linked by shingle sets of at least ``percent`` % Jaccard similarity.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (smallest id reachable over links, the
    own id included) and ``kept`` (``id_col = component_id``), one row per document row.

    Texts with equal sets are one class and stand for each other. Classes are posted under
    bands of signature coordinates; candidates that agree in enough coordinates are
    confirmed on whole sets, which are built for those candidates only. Each class first meets
    only the leader of a posting list, so that a large group of copies costs one pair per member.
    Afterwards texts that still lie in different groups are compared, pair by pair on short lists
    and block by block on long ones, so no link is lost.

    Missing and empty texts, and rows without an id, are linked with nothing: their own id is
    the component and they are kept. Rows sharing an id count as one document.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = map_texts(
        narrow,
        "text",
        "d struct<n_shingles: long, class: binary, signature: array<int>, bands: array<long>>",
        {"d": _describe(shingle_words)},
    ).select("id", "d.*")
    rows = stored(spark, described)
    classes = (
        rows.where("class is not null and id is not null")
        .groupBy("class")
        .agg(F.min("id").alias("node"))
    )
    nodes = stored(
        spark,
        rows.join(classes, (rows["id"] == classes["node"]) & (rows["class"] == classes["class"]))
        .select("node", "signature", "bands")
        .dropDuplicates(["node"]),
    )
    postings = _postings(spark, nodes)
    candidates = postings.select("node").distinct()
    signatures = stored(spark, nodes.join(candidates, "node", "left_semi").select("node", "signature"))

    id_type = docs.schema[id_col].dataType.simpleString()
    links = spark.createDataFrame([], f"u {id_type}, v {id_type}")
    groups = candidates.select("node", F.col("node").alias("component"))
    for turn in range(LEADER_ROUNDS + 2):
        placed = postings.join(groups, "node")
        lists = placed.groupBy("list").agg(
            F.min(F.struct("component", "node")).alias("first"),
            F.max("component").alias("last"),
            F.count("*").alias("length"),
        )
        met = placed.join(lists.where("first.component < last"), "list")
        if turn <= LEADER_ROUNDS:
            pairs = _leader_pairs(met) if turn < LEADER_ROUNDS else _short_list_pairs(spark, met)
            near = stored(spark, _agreeing(pairs, signatures))
            ends = near.select(F.explode(F.array("u", "v")).alias("node")).distinct()
            sets = _shingle_sets(spark, narrow, ends, shingle_words)
            links_found = _confirmed(near, sets, percent)
        else:
            long = stored(spark, met.where(F.col("length") > SHORT_LIST).select("list", "node", "component"))
            if long.isEmpty():
                break
            near = stored(spark, _agreeing_blocks(spark, long, signatures))
            sets = _shingle_sets(spark, narrow, near.select("node").distinct(), shingle_words)
            links_found = _block_links(near, sets, percent, id_type)
        found = stored(spark, links_found)
        if found.isEmpty():
            continue
        links = links.unionByName(found)
        components = connected_components(spark, links)
        groups = stored(
            spark,
            candidates.join(components, "node", "left").select(
                "node", F.coalesce("component", "node").alias("component")
            ),
        )
    whole = classes.join(groups, "node", "left").select(
        "class", F.coalesce("component", "node").alias("component")
    )
    return (
        rows.join(whole, "class", "left")
        .withColumn("component", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.col("component").alias("component_id"),
            F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
        )
    )


def _agreeing_members(own: str, other: str) -> Column:
    """Members of one block whose signature agrees with one of another group in the other block."""
    return F.filter(
        own,
        lambda x: F.exists(
            other,
            lambda y: (x["component"] != y["component"])
            & (_matches(x["signature"], y["signature"]) >= MATCHES),
        ),
    )


def _compare_sets(percent: int):
    """Compare every set of one block with every set of another, for nodes of different groups."""

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple] = []
        if len(left) and len(right):
            sizes = right["shingles"].map(len).to_numpy()
            owners = np.repeat(np.arange(len(right)), sizes)
            values, places = np.unique(np.concatenate(right["shingles"].to_list()), return_inverse=True)
            nodes, groups = right["node"].to_numpy(), right["component"].to_numpy()
            held = np.zeros(len(values) + 1, bool)
            for node, group, own in zip(left["node"], left["component"], left["shingles"]):
                at = np.searchsorted(values, own)
                at = at[values[np.minimum(at, len(values) - 1)] == own]
                held[at] = True
                common = np.bincount(owners[held[places]], minlength=len(right))
                held[at] = False
                similar = 100 * common >= percent * (len(own) + sizes - common)
                links += [(node, other) for other in nodes[similar & (groups != group)]]
        return pd.DataFrame(links, columns=["u", "v"])

    return compare


def _agreeing_blocks(spark: SparkSession, placed: DataFrame, signatures: DataFrame) -> DataFrame:
    """Nodes that meet a node of another group on a posting list and agree with its signature.

    Returns ``(a, b, first, node, component)``: the two blocks that meet, and whether the node
    stands in the first of them.

    Nodes are dealt into blocks of about ``BLOCK_NODES``: members of one group together, single
    nodes by the longest list they stand on. Blocks that meet on a list are compared whole within a task,
    so large groups of almost similar texts never turn into rows of pairs; a group's own
    blocks are not compared with each other.
    """
    lengths = placed.groupBy("list").agg(F.count("*").alias("length"))
    nodes = (
        placed.join(lengths, "list")
        .groupBy("node", "component")
        .agg(F.max(F.struct("length", "list")).alias("longest"))
    )
    sizes = nodes.groupBy("component").agg((F.count("*") > 1).alias("grouped"))
    keyed = nodes.join(sizes, "component").select(
        "node",
        "component",
        F.when(F.col("grouped"), F.col("component")).alias("whole"),
        F.when(F.col("grouped"), F.xxhash64("component")).otherwise(F.xxhash64("longest")).alias("key"),
    )
    cells = keyed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("cells"))
    blocks = stored(
        spark,
        keyed.join(cells, "key").select(
            "node",
            "component",
            "whole",
            F.xxhash64("key", F.pmod(F.xxhash64("node"), "cells")).alias("block"),
        ),
    )
    lists = placed.join(blocks.select("node", "whole", "block"), "node").select("list", "whole", "block")
    lists = stored(spark, lists.distinct())
    other = lists.select("list", F.col("whole").alias("whole2"), F.col("block").alias("block2"))
    same_group = F.coalesce(F.col("whole") == F.col("whole2"), F.lit(False))
    meeting = (
        lists.join(other, "list")
        .where((F.col("block") <= F.col("block2")) & ~same_group)
        .select(F.col("block").alias("a"), F.col("block2").alias("b"))
        .distinct()
    )
    meeting = stored(spark, meeting)
    members = stored(
        spark,
        blocks.join(signatures, "node")
        .groupBy("block")
        .agg(F.collect_list(F.struct("node", "component", "signature")).alias("members")),
    )
    left = members.select(F.col("block").alias("a"), F.col("members").alias("m"))
    right = members.select(F.col("block").alias("b"), F.col("members").alias("n"))
    sides = F.array(
        F.struct(F.lit(True).alias("first"), _agreeing_members("m", "n").alias("found")),
        F.struct(F.lit(False).alias("first"), _agreeing_members("n", "m").alias("found")),
    )
    return (
        meeting.join(left, "a")
        .join(right, "b")
        .select("a", "b", F.explode(sides).alias("side"))
        .select("a", "b", "side.first", F.explode("side.found").alias("member"))
        .select("a", "b", "first", "member.node", "member.component")
    )


def _block_links(near: DataFrame, sets: DataFrame, percent: int, id_type: str) -> DataFrame:
    """The links ``(u, v)`` between nodes of meeting blocks, compared on whole sets."""
    columns = ("a", "b", "node", "component", "shingles")
    left, right = (
        near.where(side)
        .join(sets, "node")
        .select(*[F.col(c).alias(c) for c in columns])  # new columns, so that both sides differ
        .groupBy("a", "b")
        for side in (F.col("first"), ~F.col("first"))
    )
    return left.cogroup(right).applyInPandas(_compare_sets(percent), f"u {id_type}, v {id_type}")


def drop_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Columns are unchanged. Documents without an id or without words all stay.
    """
    groups = near_duplicate_groups(spark, docs, shingle_words, percent, id_col, text_col)
    dropped = groups.where(~F.col("kept")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
