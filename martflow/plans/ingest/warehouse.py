"""The shop warehouse: raw tables loaded from files, the customer mart and catalog registration."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from martflow.functions.times import time_literal, utc_now
from martflow.plans.audit.jobs import open_audit_log
from martflow.plans.audit.runner import run_models
from martflow.plans.project import Project
from martflow.plans.shop.models import CUSTOMER_MART_MODELS, PROJECT_NAME, SHOP_MODELS
from martflow.plans.shop.staging import SELECT_LISTS
from martflow.sources.catalog import SHOP_SOURCES
from martflow.sources.files import glob
from martflow.sources.landing import RawTable
from martflow.sources.names import publish_view

MODEL_NAMESPACE = "analytics"


class Warehouse:
    """The shop tables and their audit log, stored in ``warehouse_dir``."""

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        self.spark = spark
        self.raw = {
            source.name: RawTable(spark, warehouse_dir, source)
            for source in SHOP_SOURCES
        }
        self.project = Project(
            spark,
            PROJECT_NAME,
            SHOP_MODELS,
            lambda source: self.raw[source.name].rows(),
            warehouse_dir,
        )
        self.log = open_audit_log(spark, warehouse_dir)

    def run(self, run_id: str, load_table: Callable[[RawTable], object]) -> str:
        """Call ``load_table`` on each raw table and rebuild the mart in a single logged run.

        Failures are logged and then raised. Returns the id under which the run was logged, which
        has a number added if ``run_id`` has already been used.
        """
        run_id = self.log.unused_run_id(run_id)

        def load_raw_tables() -> None:
            for table in self.raw.values():
                load_table(table)

        results = run_models(
            self.project, self.log, run_id, CUSTOMER_MART_MODELS, load=load_raw_tables
        )
        if any(result != "success" for result in results.values()):
            raise RuntimeError(f"Run {run_id} did not build the mart: {results}")
        return run_id

    def load_folder(
        self, csv_dir: str, run_id: str = "load", loaded_at: datetime | None = None
    ) -> list[str]:
        """Load the new files under ``<csv_dir>/<dataset>``, rebuild the mart and :meth:`publish`.

        Datasets without a subdirectory are skipped, but ``csv_dir`` itself must exist.
        """
        load_timestamp = time_literal(loaded_at or utc_now())

        def load_table(table: RawTable) -> None:
            if glob(self.spark, path := f"{csv_dir}/{table.source.dataset}"):
                table.load_path(path, load_timestamp)
            elif not glob(self.spark, csv_dir):
                raise FileNotFoundError(f"There is no folder {csv_dir} to load from")

        self.run(run_id, load_table)
        return self.publish()

    def publish(self) -> list[str]:
        """Register the raw tables, staging views and mart in the catalog; return their names.

        Sessions that share a persistent catalog see what the last load published. Other sessions
        must call this method themselves, which requires only the warehouse directory.
        """
        published_names = []
        for name, raw_table in self.raw.items():
            raw_table.publish(name)
            view_name = f"{MODEL_NAMESPACE}.stg_{raw_table.source.dataset}"
            columns = ", ".join(SELECT_LISTS[raw_table.source.dataset])
            publish_view(self.spark, view_name, f"SELECT {columns} FROM {name}")
            published_names += [name, view_name]
        if (mart := self.project.table("dim_customers")).exists():
            published_names.append(f"{MODEL_NAMESPACE}.dim_customers")
            mart.publish(published_names[-1])
        return published_names
