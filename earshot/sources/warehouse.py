"""Layered warehouse directory for tables, views, models and streaming checkpoints."""

import threading

from pyspark.sql import DataFrame, SparkSession

from earshot.session import scratch_path
from earshot.sources.files import glob_names
from earshot.sources.tables import Table, TableSpec

STANDARD_LAYERS = ("bronze", "silver", "gold", "artifacts", "streaming", "external")
PRODUCTION = "prod"

# Temp view names are session-wide; the lock ensures each job reads back the view it published.
_VIEW_LOCK = threading.Lock()


class Warehouse:
    """Tables stored at ``<root>/<layer>/<name>``. The root defaults to a new shared scratch path.

    A non-production ``target`` uses ``<root>/<target>``, which isolates it from production.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, target: str = PRODUCTION
    ):
        self.spark = spark
        root = str(root).rstrip("/") if root else scratch_path(spark, "warehouse")
        self.root = root if target == PRODUCTION else f"{root}/{target}"
        self.target = target
        self._tables: dict[TableSpec, Table] = {}

    def layer_name(self, layer: str) -> str:
        """Return the layer name, prefixed with the target for custom layers outside production."""
        if layer in STANDARD_LAYERS or self.target == PRODUCTION:
            return layer
        return f"{self.target}_{layer}"

    def table(self, spec: TableSpec) -> Table:
        path = f"{self.root}/{self.layer_name(spec.layer)}/{spec.name}"
        return self._tables.setdefault(spec, Table(self.spark, path, spec))

    def layers(self) -> list[str]:
        """List the folders under the root, including those that contain no tables."""
        names = glob_names(self.spark, f"{self.root}/*")
        return [name.removeprefix(f"{self.target}_") for name in names]

    def tables(self, layer: str) -> list[Table]:
        """Return all tables stored in a layer."""
        names = glob_names(self.spark, f"{self.root}/{self.layer_name(layer)}/*")
        candidates = (self.table(TableSpec(layer, name)) for name in names)
        return [
            self.table(table.stored_spec()) for table in candidates if table.exists()
        ]

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(TableSpec(layer, name)).read()

    def register(self, spec: TableSpec) -> DataFrame:
        """Register a table's current snapshot as a temp view and return it."""
        return self.publish_view(spec.layer, spec.name, self.table(spec).read())

    def register_tables(self) -> None:
        for layer in self.layers():
            for table in self.tables(layer):
                self.register(table.spec)

    def publish(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Overwrite a table, register it as a temp view and return the stored rows."""
        self.table(spec).replace(rows)
        return self.register(spec)

    def publish_view(self, layer: str, name: str, rows: DataFrame) -> DataFrame:
        """Register ``rows`` as the temp view ``<layer>_<name>`` and return that view."""
        view_name = f"{self.layer_name(layer)}_{name}"
        with _VIEW_LOCK:
            rows.createOrReplaceTempView(view_name)
            return self.spark.table(view_name)
