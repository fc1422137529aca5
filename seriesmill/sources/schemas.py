"""Schema definitions for every table that the library reads or writes."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    ``key`` lists the upsert key columns; a table without a key is append-only.
    Keyed tables are bucketed by their key, or by the subset of it in ``bucket_by``. Append-only tables are partitioned
    by ``partitions``. Files are sorted by ``layout``. Both ``partitions`` and ``layout`` hold SQL expressions.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    layout: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    partitions: dict[str, str] = field(default_factory=dict)

    @property
    def bucket_columns(self) -> tuple[str, ...]:
        return self.bucket_by or self.key

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    @property
    def file_name(self) -> str:
        """The table's name on disk, which may refer to a single Parquet file or a folder of them."""
        return f"{self.name}.parquet"

    def path_in(self, folder: str) -> str:
        return f"{folder}/{self.file_name}"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order and cast them to the declared types."""
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# Series attributes provided by the portal and by a catalogue, respectively.
DESCRIPTION_FIELDS = (
    "title",
    "frequency",
    "units",
    "seasonal_adjustment",
    "last_updated",
    "data_source",
)
CATALOGUE_FIELDS = ("series_id", "name", "url", "source_category")

# Landing tables.

CATEGORY_PAGES = Table(
    "category_pages",
    {
        "fetch_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
)
SERIES_PAGES = Table(
    "series_pages",
    {
        "fetch_id": "bigint",
        "series_id": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
)
SERIES_PAYLOADS = Table(
    "series_payloads",
    {
        "fetch_id": "bigint",
        "series_id": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
)
SERIES_CATALOGUE = Table(
    "series_catalogue", {"line_no": "bigint", **_string_columns(*CATALOGUE_FIELDS)}
)
CATALOGUE_FILES = Table(
    "catalogue_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "saved_at": "timestamp_ntz",
        "content": "string",
    },
)
INCOMING_SERIES = Table(
    "incoming_series",
    {
        "delivery_id": "bigint",
        "series_id": "string",
        "fetched_at": "timestamp_ntz",
        **_string_columns(*DESCRIPTION_FIELDS),
    },
)
INCOMING_POINTS = Table(
    "incoming_points",
    {
        "delivery_id": "bigint",
        "point_no": "int",
        "series_id": "string",
        "fetched_at": "timestamp_ntz",
        "date": "string",
        "value": "double",
    },
)
WORKER_ERRORS = Table(
    "worker_errors",
    {
        "error_id": "bigint",
        "task_id": "bigint",
        "timestamp": "timestamp_ntz",
        **_string_columns("series_id", "message"),
    },
)

# Store tables.

SERIES_METADATA = Table(
    "series_metadata",
    _string_columns(
        "series_id",
        "title",
        "frequency",
        "units",
        "seasonal_adjustment",
        "last_updated",
        "last_checked",
        "source",
        "data_source",
        "notes",
    ),
    key=("series_id",),
    layout=("series_id",),
)
SERIES_VALUES = Table(
    "series_values",
    {"series_id": "string", "date": "date", "value": "double"},
    key=("series_id", "date"),
    # A series filter prunes the scan to one bucket, and a date filter skips the other years within each bucket.
    layout=("year(date)", "series_id", "date"),
    bucket_by=("series_id",),
)
UPDATE_LOG = Table(
    "update_log",
    {
        "id": "bigint",
        "timestamp": "timestamp_ntz",
        **_string_columns("series_id", "action", "status", "message"),
    },
    layout=("timestamp", "id"),
    partitions={"day": "to_date(timestamp)"},
)
STORE_TABLES = (SERIES_METADATA, SERIES_VALUES, UPDATE_LOG)

# The store's quarantine tables: rejected input rows with their rejection reason.

REJECTED_DELIVERIES = Table(
    "rejected_deliveries", {**INCOMING_SERIES.types, "reason": "string"}
)
REJECTED_POINTS = Table(
    "rejected_points", {**INCOMING_POINTS.types, "reason": "string"}
)
REJECTED_PAYLOADS = Table(
    "rejected_payloads",
    {
        "fetch_id": "bigint",
        "line_no": "int",
        **_string_columns("series_id", "reason", "line"),
    },
    key=("fetch_id", "line_no"),
)
