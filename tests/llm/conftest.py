from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions, since the operators run many small stages with per-partition overhead."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
