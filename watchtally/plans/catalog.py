"""Reports on catalog changes and version history."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.jobs.catalog_store import CatalogStore, write_catalog_history
from watchtally.operators import catalog_changes, enrichment, pricing
from watchtally.operators.catalog import clean_catalog
from watchtally.plans.inputs import Inputs
from watchtally.sources.files import drop_malformed, split_catalog_lines
from watchtally.sources.workspace import create_work_folder


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's upserts and deletes to a stored copy of the catalog and return the result."""
    inputs = Inputs(spark, data_dir)
    store = CatalogStore(spark, create_work_folder(spark, "catalog"))
    store.initialise(inputs.raw_catalog)
    store.upsert(inputs.changes)
    return store.read()


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table with every title version and its validity interval."""
    inputs = Inputs(spark, data_dir)
    return write_catalog_history(
        inputs.raw_catalog, inputs.changes, create_work_folder(spark, "catalog-history")
    )


def enrich_plays_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to the catalog record and price valid at its start time (point-in-time join)."""
    return enrichment.enrich_plays_as_of(
        Inputs(spark, data_dir).plays, clean_catalog(catalog_history(spark, data_dir))
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a title's logged and archived plays in the week before and the week after each price change."""
    inputs = Inputs(spark, data_dir)
    plays = inputs.plays.unionByName(inputs.archive)
    return pricing.price_change_impact(
        plays, clean_catalog(catalog_history(spark, data_dir))
    )


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles added, removed or changed between the stored catalog and the later CSV export."""
    inputs = Inputs(spark, data_dir)
    csv_snapshot = drop_malformed(split_catalog_lines(inputs.catalog_lines))
    return catalog_changes.catalog_snapshot_diff(inputs.raw_catalog, csv_snapshot)
