"""Scheduled jobs: checked refresh, source-gated build, data dictionary, reports.

These are plain sequences of Spark actions a scheduler calls; each returns a
small summary DataFrame.  Only check summaries and row counts (a few dozen
values) reach the driver; all row work stays on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans import quality, reports
from ordermart.plans.layers import LAYER_OF, LAYERS, MART_NAMES, VIEW_NAMES, Layers, stored_marts, write_marts
from ordermart.session import new_run_id, storage_path
from ordermart.sources.reader import Sources
from ordermart.sources.schemas import COLUMN_DESCRIPTIONS, SOURCE_SCHEMAS
from ordermart.sources.tables import (
    MARTS_DATABASE,
    point_table,
    publish,
    published_table,
    register_view,
)


def _row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of each frame, computed in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in frames.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {row.table_name: row.row_count for row in union.collect()}


def daily_refresh(spark: SparkSession, layers: Layers, source: str = "") -> DataFrame:
    """Rebuild both marts, check the written rows, publish only if all checks pass.

    Both marts are written before either is checked, because the fact's
    foreign-key check reads the dimension.  A rejected or failed run leaves
    the previously published tables in place.
    """
    run_id = new_run_id()
    paths = write_marts(layers, run_id)
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    results = quality.mart_quality_report(stored["fct_orders"], stored["dim_customers"]).collect()
    counts = _row_counts(stored)
    failed = {name: 0 for name in MART_NAMES}
    for row in results:
        if row.failures > 0:
            failed[row.table_name] += 1
    ok = all(value == 0 for value in failed.values())
    if ok:
        publish(spark, MARTS_DATABASE, paths, source)
    status = "published" if ok else "rejected"
    return spark.createDataFrame(
        [(name, counts[name], failed[name], status) for name in MART_NAMES],
        "table_name string, row_count bigint, failed_checks int, status string",
    )


def run_daily_refresh(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Daily entry point over the raw tables in ``source_dir``."""
    return daily_refresh(spark, Layers.from_folder(spark, source_dir, as_of), source_dir)


def source_gated_build(
    spark: SparkSession, sources: Sources, through_layer: str = "marts", as_of=None
) -> DataFrame:
    """Check the sources, then build every layer up to ``through_layer``.

    When any source check fails nothing is built or replaced and every model
    is reported as ``skipped``.
    """
    if through_layer not in LAYERS:
        raise ValueError(f"through_layer must be one of {LAYERS}")
    chosen = LAYERS[: LAYERS.index(through_layer) + 1]
    models = [name for name, layer in LAYER_OF.items() if layer in chosen]
    source_results = quality.source_quality_report(sources).collect()
    schema = "layer string, table_name string, row_count bigint, status string"
    if any(row.failures > 0 for row in source_results):
        return spark.createDataFrame(
            [(LAYER_OF[name], name, None, "skipped") for name in models], schema
        )
    layers = Layers.from_sources(sources, as_of)
    built: dict[str, DataFrame] = {}
    for name in models:
        if name in VIEW_NAMES:
            built[name] = register_view(layers.model(name), VIEW_NAMES[name])
    marts = [name for name in models if LAYER_OF[name] == "marts"]
    if marts:
        paths = write_marts(layers, new_run_id())
        publish(spark, MARTS_DATABASE, paths, sources.source_dir)
        for name in marts:
            built[name] = spark.table(f"{MARTS_DATABASE}.{name}")
    counts = _row_counts(built)
    return spark.createDataFrame(
        [(LAYER_OF[name], name, counts[name], "built") for name in models], schema
    )


def run_source_gated_build(
    spark: SparkSession, source_dir: str, through_layer: str = "marts", as_of=None
) -> DataFrame:
    return source_gated_build(spark, Sources(spark, source_dir), through_layer, as_of)


DICTIONARY_MODELS = [
    "stg_orders",
    "stg_lineitems",
    "stg_customers",
    "int_order_items",
    "fct_orders",
    "dim_customers",
]


def data_dictionary(spark: SparkSession, sources: Sources, as_of=None) -> DataFrame:
    """Every column of each source and model: position, type, description, row count."""
    layers = Layers.from_sources(sources, as_of)
    relations: dict[str, DataFrame] = {name: sources[name] for name in SOURCE_SCHEMAS}
    for name in DICTIONARY_MODELS:
        relations[name] = layers.model(name)
    columns = []
    for name, df in relations.items():
        for position, field in enumerate(df.schema.fields, start=1):
            columns.append(
                (
                    name,
                    field.name,
                    position,
                    field.dataType.simpleString(),
                    COLUMN_DESCRIPTIONS.get((name, field.name)),
                )
            )
    listing = spark.createDataFrame(
        columns,
        "table_name string, column_name string, position int, data_type string,"
        " description string",
    )
    counts = None
    for name, df in relations.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return listing.join(counts, "table_name").orderBy("table_name", "position")


def run_data_dictionary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return data_dictionary(spark, Sources(spark, source_dir), as_of)


REPORTS_DATABASE = "reports"


def publish_reports(spark: SparkSession, output_dir: str | None = None) -> DataFrame:
    """Write the four standard reports from the published marts.

    Each report is written, in its sort order, to a new folder under
    ``output_dir/<report_name>/`` and the table ``reports.<report_name>`` is
    pointed at it, replacing the earlier output for readers.
    """
    output_dir = output_dir or storage_path(spark, REPORTS_DATABASE)
    run_id = new_run_id()
    written = {}
    for name, (mart, build) in reports.REPORTS.items():
        df = build(published_table(spark, MARTS_DATABASE, mart))
        path = f"{output_dir.rstrip('/')}/{name}/run={run_id}"
        # Each report has one row per segment, month or tier, so one ordered
        # file keeps its sort order for any reader.
        df.coalesce(1).write.mode("errorifexists").parquet(path)
        point_table(spark, REPORTS_DATABASE, name, path)
        written[name] = spark.read.parquet(path)
    counts = _row_counts(written)
    return spark.createDataFrame(
        [(name, counts[name]) for name in reports.REPORTS],
        "report_name string, row_count bigint",
    )


def run_publish_reports(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of=None
) -> DataFrame:
    """Write the reports from the stored marts of ``source_dir``; both are built only where missing."""
    stored_marts(spark, source_dir, as_of)
    return publish_reports(spark, output_dir)
