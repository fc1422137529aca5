"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' output and intermediate columns, plus some that require escaping.
CONFLICTING_COLUMNS = (
    *"document row id content range size copies count kept score rank key host group n_tokens token_ids".split(),
    *("lang_pred", "component_id", "min_hash", "c0", "a.b", "odd `name`"),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with nulls, blanks, duplicate rows and ids, extreme ids, rare characters and long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "x"),
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9005, 70)),
        (9006, generate_text(1, 9)),
        (9006, generate_text(2, 8)),
        (None, generate_text(3, 12)),
        (None, None),
        (-(2**63), "Ünï çødé 日本語 🙂 \x00 a b"),
        (2**63 - 1, generate_text(9007, 60_000)),
    ]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, using Arrow so that reading it starts no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[F.lit(index).alias(name) for index, name in enumerate(CONFLICTING_COLUMNS)],
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) rows with optional language and source, and add ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        create_df(
            spark, padded_rows, "doc_id long, text string, lang string, source string"
        )
    )


def stored(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
