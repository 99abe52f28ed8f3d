"""Source table definitions: names, schemas and freshness rules.

Each source is stored at ``<data_dir>/<table>.parquet``, as a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from martflow.sources.files import get_scan_bytes

_SPLIT_BYTES = 128 << 20


@dataclass(frozen=True)
class FreshnessRule:
    """Warning and error thresholds for the time since a source was last loaded."""

    warn_after: timedelta
    error_after: timedelta


@dataclass(frozen=True)
class Source:
    """A table populated by an upstream system.

    Attributes:
        name: ``<system>.<dataset>``, as it appears in lineage.
        table: The table's name in the data directory.
        columns: DDL type by column name, in table order.
        loaded_at: The load timestamp column, if any.
        freshness: Age thresholds for the latest ``loaded_at``; ``None`` skips the check.
    """

    name: str
    table: str
    columns: Mapping[str, str]
    loaded_at: str | None = None
    freshness: FreshnessRule | None = None

    @property
    def dataset(self) -> str:
        """The source name without its system prefix."""
        return self.name.rpartition(".")[2]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.table}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, repartitioning small inputs for CPU-heavy work such as text parsing.

        A table smaller than one input split may have a single row group, which would limit
        processing to one core. Larger tables are not repartitioned.
        """
        df = self.read(spark, data_dir)
        if get_scan_bytes(df) < _SPLIT_BYTES:
            return df.repartition(spark.sparkContext.defaultParallelism)
        return df

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = 32 << 30
    ) -> DataFrame:
        """Stream the table's files as they arrive, about ``batch_bytes`` per micro-batch."""
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # By default the file source ignores files a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # A plain path must be a directory, while a glob can also match a single file.
        return reader.parquet(f"{data_dir}/{{{self.table}.parquet}}")


# Row count metrics from query history, and the execution log's JSON payload columns.
ROW_COUNT_COLUMNS = (
    "rows_produced",
    "rows_inserted",
    "rows_updated",
    "rows_deleted",
    "rows_written_to_result",
)
LOG_PAYLOAD_COLUMNS = (
    "source_obj",
    "destination_obj",
    "process_config_obj",
    "error_message_obj",
    "step_execution_obj",
    "destination_data_cnt_obj",
)

# Freshness thresholds for the shop tables.
SHOP_FRESHNESS = FreshnessRule(
    warn_after=timedelta(hours=6), error_after=timedelta(hours=12)
)

CUSTOMERS = Source(
    "shop.customers",
    "raw_customers",
    {"id": "bigint", "first_name": "string", "last_name": "string"},
)
ORDERS = Source(
    "shop.orders",
    "raw_orders",
    {
        "id": "bigint",
        "user_id": "bigint",
        "order_date": "date",
        "status": "string",
        "_etl_loaded_at": "timestamp_ntz",
    },
    loaded_at="_etl_loaded_at",
    freshness=SHOP_FRESHNESS,
)
PAYMENTS = Source(
    "billing.payments",
    "raw_payments",
    {
        "id": "bigint",
        "orderid": "bigint",
        "paymentmethod": "string",
        "status": "string",
        "amount": "bigint",
        "created": "date",
        "_batched_at": "timestamp_ntz",
    },
    loaded_at="_batched_at",
    freshness=SHOP_FRESHNESS,
)
SHOP_SOURCES = (CUSTOMERS, ORDERS, PAYMENTS)

STATUS_MAPPING = Source(
    "shop.status_mapping",
    "status_mapping",
    {"status_code": "string", "status_display_name": "string"},
)
TIER_EXTRACTS = Source(
    "loyalty.tier_extracts",
    "tier_extracts",
    {"customer_id": "bigint", "tier": "string", "extracted_at": "timestamp_ntz"},
)
LANDING_FILES = Source(
    "landing.files",
    "landing_files",
    {
        "file_path": "string",
        "dataset": "string",
        "arrived_at": "timestamp_ntz",
        "file_text": "string",
    },
)
HOOK_CALLS = Source(
    "audit.hook_calls",
    "hook_calls",
    {
        "call_id": "bigint",
        "run_id": "string",
        "hook": "string",
        "called_at": "timestamp_ntz",
        "project_name": "string",
        "full_refresh": "boolean",
        "target_database": "string",
        "target_schema": "string",
        "run_settings": (
            "struct<target_name:string, dbt_version:string, which:string, warehouse:string,"
            " threads:bigint>"
        ),
        "model_name": "string",
        "node_id": "string",
        "target_table": "string",
        "materialization": "string",
        "depends_on": "array<string>",
        "query_id": "string",
        "model_rows": "bigint",
    },
)
RUN_RESULTS = Source(
    "audit.run_results",
    "run_results",
    {
        "run_id": "string",
        "result_no": "bigint",
        "model_name": "string",
        "status": "string",
        "message": "string",
        "execution_time": "double",
    },
)
EXECUTION_LOG = Source(
    "audit.execution_log",
    "execution_log",
    {
        "process_execution_log_sk": "bigint",
        "process_step_id": "string",
        "record_type": "string",
        "model_name": "string",
        "execution_status_name": "string",
        "execution_completed_ind": "string",
        "execution_type_name": "string",
        "execution_start_tmstp": "timestamp_ntz",
        "execution_end_tmstp": "timestamp_ntz",
        "processing_time_sec": "bigint",
        **dict.fromkeys(LOG_PAYLOAD_COLUMNS, "string"),
        "source_data_cnt": "bigint",
        **dict.fromkeys(ROW_COUNT_COLUMNS, "bigint"),
        "insert_tmstp": "timestamp_ntz",
        "update_tmstp": "timestamp_ntz",
        "deleted_ind": "string",
    },
)
QUERY_HISTORY = Source(
    "usage.query_history",
    "query_history",
    {
        "query_id": "string",
        "origin": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "warehouse_name": "string",
        "query_text": "string",
        "compilation_ms": "bigint",
        **dict.fromkeys(ROW_COUNT_COLUMNS, "bigint"),
    },
)
WAREHOUSE_METERING = Source(
    "usage.warehouse_metering",
    "warehouse_metering",
    {
        "warehouse_name": "string",
        "warehouse_size": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "credits_used": "decimal(18,6)",
    },
)
STORAGE_USAGE = Source(
    "usage.storage_usage",
    "storage_usage",
    {
        "database_name": "string",
        "usage_date": "date",
        "database_bytes": "bigint",
        "recovery_bytes": "bigint",
    },
)
