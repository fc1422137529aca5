"""Corpus operators wrapped as ``(spark, data_dir) -> DataFrame`` queries, using production parameters.

Tables are stored in ``data_dir`` as ``<name>.parquet``, and each query scans a full table. Text and token id outputs
are reported as digests. The ``sql`` folder contains DuckDB equivalents of some queries for use in tests.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm import (
    alignment,
    backoff,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    neighbours,
    pieces,
    quality,
    repeats,
    toxicity,
    url_rules,
)
from seriesmill.llm.encoders import ByteLevelEncoder, PieceEncoder
from seriesmill.llm.piece_model import PieceModel

QUERY_STRIDE, NEIGHBOURS = 50, 5
REPEAT_BYTES = 200
SOURCE_WEIGHTS = (3, 1, 2)
MIX = mixing.MixConfig(budget=1.5, max_epochs=2)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_MODEL_FILE = "byte_bpe_50k.json"
URL_RULES = (
    ("net", "/", url_rules.BLOCK),
    ("example.net", "/en/", url_rules.ALLOW),
    ("example.com", "/de/", url_rules.BLOCK),
    ("org", "/fr/", url_rules.ALLOW),
)
FOLDS, HELD_OUT_FOLD = 4, 2
TOXIC_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def load_byte_level_encoder(tokenizer_dir: str | None = None) -> ByteLevelEncoder:
    """Load the byte-level tokenizer used for alignment from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return ByteLevelEncoder.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_MODEL_FILE)
    )


def is_held_out() -> Column:
    """Return a predicate matching the 25% of ids held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def build_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train a quality model on the ``docs`` marked high quality and not flagged as toxic in the ``labels`` table."""
    trusted = table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT (toxic <=> 1)"
    )
    return quality.train_quality_model(docs, trusted)


def read_query_sql(query_name: str) -> str:
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of every 50th embedding by cosine similarity."""
    vectors = table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_forest(vectors), queries, NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a data mix of 1.5x the corpus size, capped at two epochs."""
    docs = table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return per-document statistics and a digest of the remaining bytes."""
    return repeats.remove_duplicate_substrings(
        table(spark, data_dir, "documents"), REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using trigram counts from all other documents (leave-one-out)."""
    return backoff.backoff_scores(table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.round_trip(docs, load_piece_model()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, after normalising whitespace."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = spark.range(1).select(
        F.stack(
            F.lit(len(URL_RULES)),
            *[F.lit(field) for rule in URL_RULES for field in rule],
        )
    )
    return url_rules.apply_url_rules(
        table(spark, data_dir, "pages"), rules.toDF("host", "path", "action")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents and check it against each language's threshold."""
    docs = table(spark, data_dir, "documents")
    return quality.classify_quality(docs, build_quality_model(spark, docs, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), "text", "lang"
    )
    return language.identify_languages(
        docs.drop("lang"), language.train_language_model(docs.filter("NOT held_out"))
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the 25% marked ``held_out`` from training."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), "text"
    )
    model = toxicity.train_toxicity_model(
        docs, table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, reporting the alignment groups as a digest."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    docs = table(spark, data_dir, "documents")
    aligned = alignment.align_tokenizers(
        docs, load_byte_level_encoder(), PieceEncoder(load_piece_model()), hash_groups
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")
