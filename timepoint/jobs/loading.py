"""Jobs that ingest raw files into a warehouse, a table store shared by multiple feeds.

Every warehouse table has a ``feed_name`` column, and ids are scoped to their feed.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, substring_index, when

from timepoint.analysis import punctuality, schedule
from timepoint.analysis.headways import headway_stats
from timepoint.errors import MissingInputError, OutputConflictError
from timepoint.operators.reshape import union_tables
from timepoint.sources import delay_files, schemas
from timepoint.sources.archives import (
    TABLE_MEMBERS,
    UnpackedArchives,
    parse_typed_records,
)
from timepoint.sources.deliveries import read_archives, read_delay_files
from timepoint.sources.files import StoragePath
from timepoint.sources.frames import create_empty_df
from timepoint.sources.network import NETWORK_TABLES, table_path
from timepoint.sources.scratch import materialize
from timepoint.sources.store import (
    TableStore,
    StoreTransaction,
    collect_partition_values,
)
from timepoint.workers import run_concurrently

FEED_KEY = ("feed_name",)

log = logging.getLogger(__name__)


def load_timetables(spark: SparkSession, archives: str, warehouse: str) -> DataFrame:
    """Overwrite each feed's timetable with its latest valid archive and return row counts per feed and table.

    Feeds without a valid archive keep their existing data. Each table is registered as a view of the same name.
    """
    raw_archives = read_archives(spark, archives)
    store = TableStore(spark, warehouse)
    with store.update() as update:
        write_timetables(raw_archives, store, update)
    store.register_views()

    current_archives = store.read("archive_checks").filter("is_current")
    tables = current_archives.select(
        "feed_name", "archive_id", explode("members").alias("member")
    )
    records = union_tables(
        store.read(name).select("feed_name", lit(member).alias("member"))
        for name, member in TABLE_MEMBERS.items()
    )
    return tables.join(
        records.groupBy("feed_name", "member").count(), ["feed_name", "member"], "left"
    ).select(
        "feed_name",
        substring_index("member", ".", 1).alias("table_name"),
        "archive_id",
        coalesce("count", lit(0)).alias("n_rows"),
    )


def load_delay_files(spark: SparkSession, delay_csvs: str, warehouse: str) -> DataFrame:
    """Overwrite ``delays`` with valid events and ``delay_rejects`` with malformed records, and return the events.

    If there are no input files, the warehouse is left unchanged.
    """
    files = read_delay_files(spark, delay_csvs)
    if files.isEmpty():
        log.info("no delay files at %s; nothing is loaded", delay_csvs)
        return create_empty_events(spark)
    with TableStore(spark, warehouse).update() as update:
        return write_events(files, update)


def quarantine_delay_records(
    spark: SparkSession, delay_csvs: str, warehouse: str
) -> DataFrame:
    """Validate delay files and write only ``delay_rejects``, so providers can fix their files before loading."""
    records = delay_files.validate_records(read_delay_files(spark, delay_csvs))
    with TableStore(spark, warehouse).update() as update:
        return update.replace("delay_rejects", delay_files.rejected(records))


def load_feeds(
    spark: SparkSession, archives: str, warehouse: str, delay_csvs: str | None = None
) -> DataFrame:
    """Load timetables and any delays, write ``headway_stats``, and return each feed's size and punctuality.

    The report covers only this batch: without delay files it shows no events, although stored events are retained.
    """
    raw_archives = read_archives(spark, archives)
    files = read_delay_files(spark, delay_csvs)
    store = TableStore(spark, warehouse)
    with store.update() as update:
        tasks = {"timetables": partial(write_timetables, raw_archives, store, update)}
        if not files.isEmpty():
            tasks["events"] = partial(write_events, files, update)
        results = run_concurrently(spark, tasks)
        tables = results["timetables"]
        headways = update.replace(
            "headway_stats",
            headway_stats(tables["stop_times"], tables["trips"], FEED_KEY),
        )
    store.register_views()

    feed_headways = headways.groupBy(*FEED_KEY).agg(
        F.sum("n_headways").alias("n_headways"),
        (F.sum(col("avg_headway_min") * col("n_headways")) / F.sum("n_headways")).alias(
            "avg_headway_min"
        ),
    )
    return (
        get_current_feeds(store)
        .join(
            schedule.compute_network_size(
                tables["routes"], tables["trips"], tables["stops"], FEED_KEY
            ),
            "feed_name",
            "left",
        )
        .join(feed_headways, "feed_name", "left")
        .join(
            punctuality.compute_overall_metrics(
                results.get("events", create_empty_events(spark)), FEED_KEY
            ),
            "feed_name",
            "left",
        )
        .fillna(0, ["n_routes", "n_trips", "n_stops", "n_headways", "n_events"])
    )


def extract_network(
    spark: SparkSession, warehouse: str, feed_name: str, data_dir: str
) -> None:
    """Extract one feed from a warehouse into a new network folder for use by reports and queries."""
    store = TableStore(spark, warehouse)
    feed = store.read("feeds").filter(col("feed_name") == feed_name).first()
    if feed is None:
        raise MissingInputError(f"the feed '{feed_name}' is not loaded in {warehouse}")
    if StoragePath(spark, data_dir).children():
        raise OutputConflictError(
            f"{data_dir} is not empty; a network is extracted into a new folder"
        )
    for name in filter(store.has, NETWORK_TABLES):
        if name == "delays" or TABLE_MEMBERS[name] in feed.members:
            df = store.read(name).filter(col("feed_name") == feed_name)
            df.drop("feed_name").write.parquet(table_path(data_dir, name))


def query_warehouse(
    spark: SparkSession,
    warehouse: str,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL over the warehouse tables, binding ``:name`` parameters as typed values."""
    store = TableStore(spark, warehouse)
    if not store.tables():
        raise MissingInputError(f"nothing has been loaded into {warehouse}")
    for name in TABLE_MEMBERS:
        spark.catalog.dropTempView(name)
    create_empty_events(spark).createOrReplaceTempView("delays")
    store.register_views()
    return spark.sql(statement, args=dict(parameters or {}))


def get_current_feeds(store: TableStore) -> DataFrame:
    """Return the feeds with a valid archive in the latest load. Other feeds keep their data but are not reported."""
    return store.read("archive_checks").filter("is_current").select(*FEED_KEY)


def write_timetables(
    archives: DataFrame, store: TableStore, update: StoreTransaction
) -> dict[str, DataFrame]:
    """Validate all archives, load any current ones that are not yet loaded, and return the full tables.

    Tables are partitioned into buckets by feed name, and only buckets containing changed feeds are rewritten.
    """
    unpacked = UnpackedArchives(archives, list(TABLE_MEMBERS.values()))
    version_cols = ["feed_name", "archive_id", "fetched_at", "checksum"]
    changed = (
        update.replace("archive_checks", unpacked.validate())
        .filter("is_current")
        .select(*version_cols, "members")
    )
    bucket_expr, changed_buckets, unchanged_buckets = (
        store.bucket("feed_name"),
        [],
        set(),
    )
    if store.has("feeds"):
        changed = materialize(changed.join(store.read("feeds"), version_cols, "anti"))
        changed_buckets = collect_partition_values(changed, bucket_expr)
        unchanged_buckets = set(
            collect_partition_values(store.read("feeds"), bucket_expr)
        ).difference(changed_buckets)

    def upsert_feeds(name: str, df: DataFrame) -> DataFrame:
        if changed_buckets:
            df = df.unionByName(
                store.read(name, changed_buckets).join(changed, "feed_name", "anti")
            )
        return store.read_with(
            name,
            unchanged_buckets,
            update.replace_parts(name, df, bucket_expr, changed_buckets),
        )

    def load_table(name: str) -> DataFrame:
        schema = schemas.TIMETABLE[name]
        records = parse_typed_records(
            unpacked.blocks(TABLE_MEMBERS[name]).join(changed, "archive_id", "semi"),
            schema,
        )
        return upsert_feeds(
            name, records.select("feed_name", *schema.names, "extra_columns")
        )

    tasks = {name: partial(load_table, name) for name in TABLE_MEMBERS}
    return run_concurrently(
        store.spark, tasks | {"feeds": partial(upsert_feeds, "feeds", changed)}
    )


def write_events(files: DataFrame, update: StoreTransaction) -> DataFrame:
    """Parse delay files and write valid events and rejected records in a single pass."""
    target_table = when(col("fault").isNull(), "delays").otherwise("delay_rejects")
    columns_by_table = {
        "delays": delay_files.ACCEPTED_COLUMNS,
        "delay_rejects": delay_files.REJECTED_COLUMNS,
    }
    return update.replace_several(
        delay_files.validate_records(files), target_table, columns_by_table
    )["delays"]


def create_empty_events(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the warehouse event schema."""
    return create_empty_df(spark, schemas.LOADED_EVENTS)
