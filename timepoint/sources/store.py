"""A store of Parquet tables with atomic multi-table commits.

A transaction only writes new directories. It commits by publishing the next manifest version, a small JSON file
that lists the directories of every table. Readers therefore never see partial output, an interrupted job leaves
the previous version usable, and a job can read the table that it is overwriting.

Large tables are partitioned by day, by a hash bucket of a key or by both, and a transaction can overwrite some
partitions without rewriting the others. The manifest also holds each job's progress metadata (``marks``), such as the
last committed micro-batch ID, so that the job can resume after a restart.
Only one job may write to a store at a time. Files are never deleted: see :meth:`TableStore.superseded_folders`.
"""

from __future__ import annotations

import copy
import json
import logging
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from timepoint.errors import MissingInputError
from timepoint.functions import ColumnOrName, as_column
from timepoint.sources.files import StoragePath
from timepoint.sources.frames import create_empty_df

PartitionValue = date | int | str | None
PartitionDirs = dict[str, list[str]]

_PARTITION_COLUMN = "stored_part"
_NULL_PARTITION = "undated"
_MAX_APPENDS = 16
_MAX_OPEN_FILES = 64

log = logging.getLogger(__name__)


def _format_partition_name(part: PartitionValue) -> str:
    return _NULL_PARTITION if part is None else str(part)


def collect_partition_values(
    rows: DataFrame, part: ColumnOrName
) -> list[PartitionValue]:
    """Collect the distinct partition values. The result is bounded by the number of days and buckets, not rows."""
    return [row[0] for row in rows.select(part).distinct().collect()]


class TableStore:
    """A snapshot of the tables under ``root``, as of the latest manifest when the store was opened or last updated."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = StoragePath(spark, root)
        manifest_files = [
            name
            for name in (self.root / "manifests").children()
            if name.endswith(".json")
        ]
        if manifest_files:
            self._manifest = json.loads(
                (self.root / f"manifests/{manifest_files[-1]}").read_text()
            )
        else:
            # More buckets mean smaller rewrites but more files. The count is fixed at creation, based on cluster size.
            n_buckets = min(
                256,
                max(4, math.isqrt(int(spark.conf.get("spark.sql.shuffle.partitions")))),
            )
            self._manifest = {
                "version": 0,
                "buckets": n_buckets,
                "marks": {},
                "tables": {},
            }

    @property
    def version(self) -> int:
        """The number of committed transactions."""
        return self._manifest["version"]

    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def has(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the last committed metadata value for ``name``, or ``default`` if there is none."""
        return self._manifest["marks"].get(name, default)

    def bucket(self, key: ColumnOrName, day: ColumnOrName | None = None) -> Column:
        """Build a partition expression from the hash bucket of ``key``, prefixed with ``day`` if given."""
        bucket = pmod(xxhash64(key), self._manifest["buckets"])
        return (
            bucket
            if day is None
            else concat_ws("_", as_column(day).cast("string"), bucket)
        )

    def days(self, name: str) -> list[date]:
        """Return the sorted partition dates of a table that is partitioned by day only."""
        partitions = self._manifest["tables"][name]["parts"] if self.has(name) else ()
        return sorted(
            date.fromisoformat(day) for day in partitions if day != _NULL_PARTITION
        )

    def read(
        self, name: str, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        if not self.has(name):
            raise MissingInputError(f"there is no table '{name}' in {self.root}")
        table = self._manifest["tables"][name]
        partition_names = (
            table["parts"]
            if partitions is None
            else set(map(_format_partition_name, partitions))
        )
        dirs = sorted(
            directory
            for partition in partition_names
            for directory in table["parts"].get(partition, ())
        )
        return _read_parquet_dirs(
            self.spark, self.root, dirs, StructType.fromJson(table["schema"])
        )

    def read_with(
        self, name: str, partitions: Collection[PartitionValue], new_rows: DataFrame
    ) -> DataFrame:
        """Union ``new_rows`` with the stored rows of the given partitions, if the table exists."""
        if not self.has(name):
            return new_rows
        return new_rows.unionByName(
            self.read(name, partitions).select(*new_rows.columns)
        )

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(name)

    @contextmanager
    def update(self, **marks: Any) -> Iterator[StoreTransaction]:
        """Open a transaction, and commit its writes together with ``marks`` if the block exits without an error."""
        manifest = copy.deepcopy(self._manifest)
        manifest["version"] += 1
        manifest["marks"] |= marks
        yield StoreTransaction(
            self.spark, self.root, manifest["tables"], manifest["marks"]
        )
        (self.root / f"manifests/{manifest['version']:012d}.json").publish_text(
            json.dumps(manifest)
        )
        self._manifest = manifest
        log.info("published version %d of %s", manifest["version"], self.root)

    def superseded_folders(self) -> list[str]:
        """List directories that no current table references. They are safe to delete while no job is running."""
        referenced_dirs = {
            directory.partition("/")[0]
            for table in self._manifest["tables"].values()
            for dirs in table["parts"].values()
            for directory in dirs
        }
        return [
            f"{self.root}/data/{name}"
            for name in (self.root / "data").children()
            if name not in referenced_dirs
        ]


class StoreTransaction:
    """The staged writes of one commit. Writes return their rows, read back from storage, for deriving other tables.

    ``part`` is the partition expression. Rows are rebalanced on it so that a small partition gets one file and a large
    one many tasks; ``gather=False`` skips that shuffle for tables that are large enough to avoid small files anyway.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: StoragePath,
        tables: dict[str, dict],
        marks: dict[str, Any],
    ):
        self._spark = spark
        self._root = root
        self._tables = tables
        self.marks = marks

    def replace(
        self,
        name: str,
        rows: DataFrame,
        part: ColumnOrName | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite an entire table."""
        return self._write(name, rows, part, gather, kept={})

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        part: ColumnOrName,
        partitions: Collection[PartitionValue],
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite the given partitions of a table. Any of them with no data in ``rows`` become empty."""
        overwritten = set(map(_format_partition_name, partitions))
        retained = {
            partition: dirs
            for partition, dirs in self._parts(name).items()
            if partition not in overwritten
        }
        return self._write(name, rows, part, gather, retained)

    def append(
        self,
        name: str,
        rows: DataFrame,
        part: ColumnOrName | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Append rows to a table."""
        return self._write(name, rows, part, gather, kept=self._parts(name))

    def accumulate(
        self,
        name: str,
        rows: DataFrame,
        part: ColumnOrName,
        merge: Callable[..., DataFrame],
    ) -> None:
        """Append partial aggregates for readers to ``merge``, and compact partitions that exceed ``_MAX_APPENDS``."""
        self.append(name, rows, part)
        to_compact = {
            partition: dirs
            for partition, dirs in self._parts(name).items()
            if len(dirs) > _MAX_APPENDS
        }
        if to_compact:
            partial_aggregates = _read_parquet_dirs(
                self._spark, self._root, sum(to_compact.values(), []), rows.schema
            )
            self.replace_parts(name, merge(partial_aggregates), part, to_compact)

    def replace_several(
        self,
        rows: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Overwrite several tables, each with its own columns, in one pass. Rows are routed by ``target_table``."""
        directory = f"{'-'.join(columns_by_table)}-{uuid.uuid4().hex}"
        new_dirs = self._write_parts(
            rows.withColumn(_PARTITION_COLUMN, target_table), directory
        )
        partitions_by_table = {
            name: {_NULL_PARTITION: subdir} for name, subdir in new_dirs.items()
        }
        return {
            name: self._record(
                name,
                rows.select(*columns).schema,
                partitions_by_table.get(name, {}),
                kept={},
            )
            for name, columns in columns_by_table.items()
        }

    def _parts(self, name: str) -> PartitionDirs:
        return self._tables[name]["parts"] if name in self._tables else {}

    def _write(
        self,
        name: str,
        rows: DataFrame,
        part: ColumnOrName | None,
        gather: bool,
        kept: PartitionDirs,
    ) -> DataFrame:
        directory = f"{name}-{uuid.uuid4().hex}"
        if part is None:
            rows.write.parquet(f"{self._root}/data/{directory}")
            return self._record(name, rows.schema, {_NULL_PARTITION: directory}, kept)
        output_df = rows.withColumn(
            _PARTITION_COLUMN,
            coalesce(as_column(part).cast("string"), lit(_NULL_PARTITION)),
        )
        if gather:
            new_dirs = self._write_parts(
                output_df.hint("rebalance", _PARTITION_COLUMN), directory
            )
        else:
            with _with_concurrent_writers(output_df) as unsorted_df:
                new_dirs = self._write_parts(unsorted_df, directory)
        return self._record(name, rows.schema, new_dirs, kept)

    def _write_parts(self, rows: DataFrame, directory: str) -> dict[str, str]:
        target = self._root / f"data/{directory}"
        rows.write.partitionBy(_PARTITION_COLUMN).parquet(str(target))
        return {
            child.partition("=")[2]: f"{directory}/{child}"
            for child in target.children()
            if child.startswith(_PARTITION_COLUMN)
        }

    def _record(
        self,
        name: str,
        schema: StructType,
        new_dirs: dict[str, str],
        kept: PartitionDirs,
    ) -> DataFrame:
        partitions = kept | {
            key: [*kept.get(key, ()), directory] for key, directory in new_dirs.items()
        }
        self._tables[name] = {"schema": schema.jsonValue(), "parts": partitions}
        return _read_parquet_dirs(
            self._spark, self._root, list(new_dirs.values()), schema
        )


@contextmanager
def _with_concurrent_writers(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` in a new session with concurrent output writers, so partitioned writes avoid a sort and spill.

    Changing the config of the caller's session would break writes that other threads have already planned in it.
    """
    spark = rows.sparkSession
    view = f"unsorted_{uuid.uuid4().hex}"
    session = spark.newSession()
    for name, value in {
        "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES,
        **spark.conf.getAll,
    }.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    rows.createGlobalTempView(view)
    try:
        yield session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _read_parquet_dirs(
    spark: SparkSession, root: StoragePath, dirs: list[str], schema: StructType
) -> DataFrame:
    if not dirs:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(
        *(f"{root}/data/{directory}" for directory in dirs)
    )
