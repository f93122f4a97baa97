"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; :func:`run` writes each
result as Parquet in the cluster's shared folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnel_kpi.llm.decontamination import drop_contaminated
from funnel_kpi.llm.mixing import mix_documents
from funnel_kpi.llm.near_duplicates import drop_near_duplicates
from funnel_kpi.llm.queries import SHARDS, table, toxicity_model
from funnel_kpi.llm.sharding import assign_shards
from funnel_kpi.llm.toxicity import score_toxicity
from funnel_kpi.sources.tables import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below 0.5."""
    model = toxicity_model(spark, data_dir)
    score = "toxicity of this text"
    return score_toxicity(docs, model, into=score).where(f"`{score}` < 0.5").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % of their five-word shingles."""
    return drop_near_duplicates(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mix_documents(spark, docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all documents into even shards; adds ``position``, ``shard`` and ``slot``."""
    return assign_shards(docs, SHARDS, ["doc_id", "text"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the sharded corpus."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir))
    return docs
