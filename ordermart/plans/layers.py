"""The model layers over one source folder, and the jobs that expose them.

``Layers`` wires staging, intermediate and mart models to the sources lazily;
nothing runs until a job writes or a caller acts.  The ``run_*`` functions are
the entry points a scheduler or notebook calls with a session and the folder
holding the raw sources:

* staging and intermediate models become session views under their layer
  names (``stg_tpch_orders``, ``stg_tpch_lineitems``, ``stg_tpch_customers``,
  ``int_order_items``), storing no rows;
* marts are stored as published tables in the ``marts`` database, the fact
  laid out by ``order_date``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import intermediate, marts, staging
from ordermart.session import new_run_id
from ordermart.sources.reader import Sources
from ordermart.sources.tables import (
    MARTS_DATABASE,
    materialize_table,
    publish,
    published_table,
    register_view,
    release,
    write_version,
)

VIEW_NAMES = {
    "stg_orders": "stg_tpch_orders",
    "stg_lineitems": "stg_tpch_lineitems",
    "stg_customers": "stg_tpch_customers",
    "int_order_items": "int_order_items",
}
LAYER_OF = {
    "stg_orders": "staging",
    "stg_lineitems": "staging",
    "stg_customers": "staging",
    "int_order_items": "intermediate",
    "fct_orders": "marts",
    "dim_customers": "marts",
}
LAYERS = ["staging", "intermediate", "marts"]


class Layers:
    """Staging, intermediate and mart DataFrames over a set of raw frames."""

    def __init__(
        self,
        order_lines: DataFrame,
        order_headers: DataFrame,
        accounts: DataFrame,
        as_of=None,
    ):
        self.order_lines = order_lines
        self.order_headers = order_headers
        self.accounts = accounts
        self.as_of = as_of

    @classmethod
    def from_sources(cls, sources: Sources, as_of=None) -> "Layers":
        """Layers that open each source when a model first needs it."""
        layers = cls.__new__(cls)
        layers._sources, layers.as_of = sources, as_of
        return layers

    @cached_property
    def order_lines(self) -> DataFrame:
        return self._sources.order_lines

    @cached_property
    def order_headers(self) -> DataFrame:
        return self._sources.order_headers

    @cached_property
    def accounts(self) -> DataFrame:
        return self._sources.accounts

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str, as_of=None) -> "Layers":
        return cls.from_sources(Sources(spark, source_dir), as_of)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.order_headers)

    @cached_property
    def stg_lineitems(self) -> DataFrame:
        return staging.stg_lineitems(self.order_lines)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.accounts)

    @cached_property
    def int_order_items(self) -> DataFrame:
        return intermediate.int_order_items(self.stg_lineitems, self.stg_orders)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_lineitems, self.stg_orders, self.stg_customers)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.stg_orders, self.as_of)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register_views(self, names=None) -> None:
        for name in names or VIEW_NAMES:
            register_view(self.model(name), VIEW_NAMES[name])


MART_NAMES = ["fct_orders", "dim_customers"]
CLUSTER_KEYS = {"fct_orders": "order_date"}


def write_marts(layers: Layers, run_id: str, database: str = MARTS_DATABASE) -> dict[str, str]:
    """Write unpublished versions of both marts; return their folders."""
    return {
        name: write_version(layers.model(name), database, name, run_id, clustered_by=CLUSTER_KEYS.get(name))
        for name in MART_NAMES
    }


def stored_marts(spark: SparkSession, source_dir: str, as_of=None) -> dict[str, DataFrame]:
    """Both marts of ``source_dir`` as they are stored; they are built first only where they are missing."""
    stored = release(spark, MARTS_DATABASE)
    if any(name not in stored or stored[name].source != source_dir for name in MART_NAMES):
        paths = write_marts(Layers.from_folder(spark, source_dir, as_of), new_run_id())
        publish(spark, MARTS_DATABASE, paths, source_dir)
    return {name: published_table(spark, MARTS_DATABASE, name) for name in MART_NAMES}


def run_stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expose the staged order headers as the view ``stg_tpch_orders``."""
    return register_view(Layers.from_folder(spark, source_dir).stg_orders, VIEW_NAMES["stg_orders"])


def run_stg_lineitems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expose the staged order lines as the view ``stg_tpch_lineitems``."""
    layers = Layers.from_folder(spark, source_dir)
    return register_view(layers.stg_lineitems, VIEW_NAMES["stg_lineitems"])


def run_stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expose the staged accounts as the view ``stg_tpch_customers``."""
    layers = Layers.from_folder(spark, source_dir)
    return register_view(layers.stg_customers, VIEW_NAMES["stg_customers"])


def run_int_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expose lines joined to their headers as the view ``int_order_items``."""
    layers = Layers.from_folder(spark, source_dir)
    return register_view(layers.int_order_items, VIEW_NAMES["int_order_items"])


def run_fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order fact and store it as ``marts.fct_orders``, laid out by date."""
    layers = Layers.from_folder(spark, source_dir)
    return materialize_table(
        layers.fct_orders, "fct_orders", MARTS_DATABASE, clustered_by="order_date", source=source_dir
    )


def run_dim_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Build the customer dimension and store it as ``marts.dim_customers``."""
    layers = Layers.from_folder(spark, source_dir, as_of)
    return materialize_table(layers.dim_customers, "dim_customers", MARTS_DATABASE, source=source_dir)
