"""Build the six models in dependency order, and reopen them in later sessions."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.models.enriched import ENRICHED_TABLE, enrich, store_enriched
from payloom.models.marts import MARTS, Mart
from payloom.models.staging import (
    STAGING_VIEWS,
    register_view,
    register_staging_views,
    stage_transactions,
)
from payloom.operators.joins import union_all
from payloom.operators.skew import is_estimated_small
from payloom.plans.load import staging_tables, read_uncastable_transaction
from payloom.schemas import DATASETS
from payloom.session import run_concurrently
from payloom.sources.filesystem import Location
from payloom.sources.tables import read_table
from payloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Metadata from the last successful build: the source location and each model's materialization and parents.
_CATALOG = "catalog"

_FACTS = "int_payroll_enriched"


def log_stored(model: str) -> None:
    log.info("Stored %s", model)


def build_all(
    warehouse: Warehouse,
    data_dir: str | None = None,
    on_stored: Callable[[str], None] = log_stored,
) -> dict[str, DataFrame]:
    """Register the staging views, write the fact table, then build both marts from it.

    The views read the source tables in `data_dir`, defaulting to the warehouse's staging tables. `on_stored` is
    called after each table is written. Failures are raised before any downstream model is modified.
    Returns the models keyed by SQL view name.
    """
    views = register_staging_views(_read_sources(warehouse, data_dir))
    uncastable_df = read_uncastable_transaction(warehouse) if data_dir is None else None
    _validate_casts(views["stg_transactions"], uncastable_df)
    facts = enrich(
        views["stg_transactions"], views["stg_employees"], views["stg_pay_periods"]
    )
    enriched = store_enriched(warehouse, facts)
    on_stored(_FACTS)

    def write_mart(mart: Mart) -> tuple[str, DataFrame]:
        mart_df = warehouse.replace(mart.table, mart.from_enriched(enriched))
        on_stored(mart.name)
        return mart.name, mart_df

    marts = run_concurrently(
        warehouse.spark, *(partial(write_mart, mart) for mart in MARTS)
    )
    _record_catalog(warehouse, data_dir)
    return {
        **views,
        **{name: register_view(name, df) for name, df in [(_FACTS, enriched), *marts]},
    }


def open_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the six models from a previous build as SQL views in this session, and return them."""
    catalog = _read_catalog(warehouse)
    tables = {
        name: model["table"]
        for name, model in catalog["models"].items()
        if model["kind"] == "table"
    }
    table_models = {
        name: register_view(name, warehouse.read(table))
        for name, table in tables.items()
    }
    return {
        **register_staging_views(_read_sources(warehouse, catalog["data_dir"])),
        **table_models,
    }


def _validate_casts(staged_df: DataFrame, uncastable_df: DataFrame | None) -> None:
    """Fail fast on cast errors, before a large table is shuffled or written.

    `uncastable_df` holds the result of the load-time check of the whole table. Without it, a scan is needed.
    """
    if uncastable_df is not None:
        stage_transactions(uncastable_df).collect()
    elif not is_estimated_small(staged_df):
        staged_df.write.format("noop").mode("overwrite").save()


def _read_sources(warehouse: Warehouse, data_dir: str | None) -> dict[str, DataFrame]:
    if data_dir is None:
        return staging_tables(warehouse)
    return {
        dataset.name: read_table(warehouse.spark, data_dir, dataset.table)
        for dataset in DATASETS
    }


def _record_catalog(warehouse: Warehouse, data_dir: str | None) -> None:
    sources = {
        dataset.name: dataset.table if data_dir else dataset.name
        for dataset in DATASETS
    }
    models = {
        **{
            view: {"kind": "view", "parents": [sources[name]]}
            for view, (name, _) in STAGING_VIEWS.items()
        },
        _FACTS: {
            "kind": "table",
            "parents": sorted(STAGING_VIEWS),
            "table": ENRICHED_TABLE,
        },
        **{
            mart.name: {"kind": "table", "parents": [_FACTS], "table": mart.table}
            for mart in MARTS
        },
    }
    data_dir = data_dir and Location(warehouse.spark, data_dir).qualified_path
    commits = warehouse.commits(_CATALOG)
    commits.add({"data_dir": data_dir, "models": models}, after=commits.latest())


def _read_catalog(warehouse: Warehouse) -> dict:
    if not (catalog := warehouse.commits(_CATALOG).latest()):
        raise FileNotFoundError(f"No models have been built in {warehouse.root}")
    return catalog


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Return one row per model column, with its type, null count, and the model's materialization and parents."""
    models = _read_catalog(warehouse)["models"]

    def build_column_stats(name: str, data_type: str) -> Column:
        null_count = F.count_if(F.isnull(name)).alias("null_count")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            null_count,
        )

    def describe_model(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(name).alias("model"),
            F.lit(models[name]["kind"]).alias("kind"),
            F.lit(models[name]["parents"]).alias("parents"),
            F.count("*").alias("row_count"),
            F.array(*(build_column_stats(*field) for field in df.dtypes)).alias(
                "columns"
            ),
        )

    return (
        union_all(
            describe_model(name, df) for name, df in open_models(warehouse).items()
        )
        .select("*", F.inline("columns"))
        .select(
            "model",
            "column_name",
            "kind",
            "data_type",
            "parents",
            "row_count",
            "null_count",
        )
    )


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model with its materialization (view or table), row count and column count."""

    def describe_model(name: str) -> DataFrame:
        return models[name].select(
            F.lit(name).alias("model"),
            F.lit("view" if name in STAGING_VIEWS else "table").alias("kind"),
            F.count("*").alias("row_count"),
            F.lit(len(models[name].columns)).alias("column_count"),
        )

    return union_all(map(describe_model, models))


def build_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all models from previously loaded tables, and return a summary of each model."""
    return describe_models(build_all(Warehouse(spark, output_dir), data_dir))


def model_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all models, then list their columns and lineage from a new session."""
    warehouse = Warehouse(spark, output_dir)
    build_all(warehouse, data_dir)
    return describe_columns(Warehouse(spark.newSession(), warehouse.root))
