"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.llm.decontamination import find_benchmark_overlaps
from funnel_kpi.llm.lattice_model import score_texts
from funnel_kpi.llm.licenses import scan_licenses
from funnel_kpi.llm.main_text import extract_main_text
from funnel_kpi.llm.mixing import mixing_plan
from funnel_kpi.llm.near_duplicates import near_duplicate_groups
from funnel_kpi.llm.piece_ids import decode_pieces, encode_pieces
from funnel_kpi.llm.sharding import assign_shards
from funnel_kpi.llm.target_resampling import draw_by_weight, weigh_by_target
from funnel_kpi.llm.text import id_remainder
from funnel_kpi.llm.token_counts import count_tokens
from funnel_kpi.llm.toxicity import ConvClassifier, score_toxicity, train_toxicity

TOKEN_LIMIT = 4096
SHARDS = 8


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of each document, beside its source's target."""
    plan = mixing_plan(spark, table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
        F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("row"),
    ).drop("row")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document; one in seven documents is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 7) == 2
    scores = score_texts(spark, docs, docs.where(~held_out), tokenizer_file())
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on two-word shingles at 80 % similarity."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(spark, docs, shingle_words=2, percent=80)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    phrases, notices = F.col("license.phrases"), F.col("license.notices")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(docs).select(
        "doc_id",
        "license.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"),
        joined(F.concat(phrases["label"], notices["label"])).alias("labels"),
        "license.score",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents: the item, the place and the words that agree."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_overlaps(docs, table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle into eight even shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(rows, SHARDS, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "position",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ConvClassifier:
    """A toxicity classifier learned from labelled documents; one in five, by id, is held out."""
    labels = table(spark, data_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    return train_toxicity(spark, table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; one in five documents is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, data_dir), into="score").select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the tenth that is drawn.

    Documents with fewer than 20 words are weighed but never drawn.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    weighed = weigh_by_target(docs, table(spark, data_dir, "benchmark"), words=1).drop("text")
    drawn = draw_by_weight(spark, weighed, percent=10, eligible=F.col("n_words") >= 20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, tokenizer_file()).drop("text")
    return decode_pieces(encoded, tokenizer_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
