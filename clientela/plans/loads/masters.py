"""Master tables built from daily snapshots: product history (SCD Type 2) and latest place state (SCD Type 1)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.operators.joins import skew_join
from clientela.operators.merges import (
    LoadCounts,
    append_versions,
    require_unique_keys,
    upsert,
    with_validity_period,
)
from clientela.operators.rows import keep_latest
from clientela.plans.batches import split_backlog_and_latest, delivery_dates
from clientela.plans.inputs import CATEGORY_LEVELS, PLACE_KEY, PRODUCT_KEY
from clientela.sources.tables import read_table
from clientela.sources.warehouse import Table, Warehouse, WriteResult

log = logging.getLogger(__name__)

PRODUCT_ATTRIBUTES = ("product_name", "brand_name", *CATEGORY_LEVELS, "unit_price")
PLACE_ATTRIBUTES = ("place_name", "segment", "status", "region", "district", "mall")


def product_master_table(warehouse: Warehouse) -> Table:
    """Return the product version table. Only start dates are stored; ``with_validity_period`` derives end dates."""
    return warehouse.table(
        "product_master", partition_by=["start_date"], cluster_by=PRODUCT_KEY
    )


def place_master_table(warehouse: Warehouse) -> Table:
    """Return the place table. Only late snapshots change ``first_date``, so upserts rarely repartition a place."""
    return warehouse.table(
        "place_master", partition_by=["first_date"], cluster_by=PLACE_KEY
    )


def apply_product_snapshots(master: Table, snapshots: DataFrame) -> LoadCounts:
    """Append a version for each new or changed product in one or more daily snapshots."""
    versions = snapshots.withColumnRenamed("process_date", "start_date")
    counts = append_versions(master, versions, PRODUCT_KEY, PRODUCT_ATTRIBUTES)
    log.info("%s: read %d rows, wrote %d", master.name, counts.read, counts.written)
    return counts


def merge_place_snapshots(master: Table, snapshots: DataFrame) -> WriteResult:
    """Upsert one or more daily snapshots, raising an error if a place has conflicting rows on the same day.

    Snapshots may arrive out of order: a late one can move ``first_date`` back, but never overwrites newer data.
    """
    updates = snapshots.distinct().withColumnRenamed("process_date", "last_date")
    require_unique_keys(updates, [*PLACE_KEY, "last_date"])
    updates = updates.withColumn("first_date", F.col("last_date"))
    existing = skew_join(
        master.ensure(updates.schema).read(),
        updates.select(*PLACE_KEY),
        PLACE_KEY,
        "left_semi",
    )
    versions = updates.withColumn("incoming", F.lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    latest = keep_latest(
        versions, PLACE_KEY, ["last_date", "incoming"], earliest=F.min("first_date")
    )
    return upsert(
        master,
        latest.withColumn("first_date", F.col("earliest")).drop("earliest", "incoming"),
        PLACE_KEY,
    )


def _split_into_batches(snapshots: DataFrame) -> list[DataFrame]:
    batches = split_backlog_and_latest(delivery_dates(snapshots, "process_date"))
    return [snapshots.filter(F.col("process_date").isin(*days)) for days in batches]


def product_master_history(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Maintain the full product version history, appending only the changes in each daily snapshot."""
    master = product_master_table(Warehouse.open(spark, database))
    for snapshots in _split_into_batches(
        read_table(spark, data_dir, "product_snapshots")
    ):
        apply_product_snapshots(master, snapshots)
    scd_columns = ("start_date", "end_date", "flag_active", "change_type")
    return with_validity_period(master.read(), PRODUCT_KEY).select(
        *PRODUCT_KEY, *scd_columns, *PRODUCT_ATTRIBUTES
    )


def place_master_upsert(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Maintain the latest version of every store and merchant, including those absent from later snapshots."""
    master = place_master_table(Warehouse.open(spark, database))
    for snapshots in _split_into_batches(
        read_table(spark, data_dir, "place_snapshots")
    ):
        merge_place_snapshots(master, snapshots)
    return master.read().select(
        *PLACE_KEY, *PLACE_ATTRIBUTES, "first_date", "last_date"
    )
