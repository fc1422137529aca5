"""Turn raw documents into training tokens: quality filter, exact and near deduplication, source mixing, tokenisation.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All but the
last return rows of ``docs`` unchanged, preserving the input schema. Every stage handles nulls in any column, texts of
any length, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill.llm import exact_dedup, mixing, near_dedup, pieces, quality, queries
from seriesmill.sources.scratch import new_scratch_path, written


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts, and those whose perplexity is an outlier for their language."""
    return quality.drop_low_quality(
        docs, queries.build_quality_model(spark, docs, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the smallest id. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Rows without words or an id are kept."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that each source, including null, gets its target share of words."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS), queries.MIX
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, ending in the EOS id. A null text yields only the EOS id."""
    return pieces.encode(docs, queries.load_piece_model())


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output in shared scratch storage."""
    docs = queries.table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
