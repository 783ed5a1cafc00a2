"""Expose prebuilt warehouse models as a source for downstream jobs."""

from pyspark.sql import DataFrame

from earshot.plans.warehouse.dimensions import DIM_EPISODES, DIM_PODCAST
from earshot.plans.warehouse.facts import FACT
from earshot.sources.raw import Source, read_all_tables
from earshot.sources.warehouse import Warehouse

SHARED_MODELS = (DIM_PODCAST, DIM_EPISODES, FACT)


def with_built_models(source: Source, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return ``source`` extended with the prebuilt dimension and fact tables.

    With only raw tables, a job recomputes the models it needs, and building the fact table
    shuffles all events. With prebuilt models, a dashboard needs just one scan of a few columns.
    """
    tables = map(warehouse.table, SHARED_MODELS)
    built_models = {
        table.spec.name: table.read().drop("loaded_at")
        for table in tables
        if table.exists()
    }
    if not built_models:
        raise FileNotFoundError(f"no models have been built in {warehouse.root}")
    return read_all_tables(warehouse.spark, source) | built_models
