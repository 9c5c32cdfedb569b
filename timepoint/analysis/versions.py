"""Change detection between consecutive versions of a timetable feed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, explode, lit, unix_seconds, when

from timepoint.functions.service_time import HOUR, period_start
from timepoint.operators.reshape import union_tables
from timepoint.operators.sequences import pair_with_previous
from timepoint.sources.archives import UnpackedArchives
from timepoint.sources.csv_text import parse_blocks
from timepoint.sources.scratch import materialize


class _ComparisonSpec(NamedTuple):
    """The fields of an archive member to compare for an entity.

    Only members with ``lists`` set determine whether the entity exists.
    """

    member: str
    entity: str
    fields: tuple[str, ...]
    lists: bool = True


_COMPARISON_SPECS = (
    _ComparisonSpec("stops.txt", "stop", ("stop_name", "stop_lat", "stop_lon")),
    _ComparisonSpec(
        "routes.txt", "route", ("route_short_name", "route_long_name", "route_type")
    ),
    _ComparisonSpec("trips.txt", "trip", ("route_id", "service_id")),
    _ComparisonSpec("stop_times.txt", "trip", ("stop_id", "arrival_time"), lists=False),
)


def diff_feed_versions(archives: UnpackedArchives) -> DataFrame:
    """Return the stops, routes and trips added, removed or changed between consecutive valid archives of a feed.

    An entity has changed if any of its records appears in only one of the two archives. This gives an exact set
    comparison of a trip's stop times without collecting them into an array.
    """
    version_pairs = materialize(
        pair_with_previous(
            archives.validate()
            .filter(col("status") == "ok")
            .select("feed_name", "fetched_at", "archive_id"),
            within=["feed_name"],
            order=["fetched_at", "archive_id"],
            period=period_start(unix_seconds("fetched_at"), HOUR),
            carry=["archive_id"],
        ).select(
            "feed_name",
            "archive_id",
            col("previous.archive_id").alias("previous_archive_id"),
        )
    )
    exploded_pairs = version_pairs.select(
        col("archive_id").alias("newer_id"),
        explode(array("archive_id", "previous_archive_id")).alias("archive_id"),
    )
    is_newer = col("archive_id") == col("newer_id")
    in_newer = col("in_newer")
    in_older = col("in_older")
    defines_entity = col("lists")
    exists_in_newer = bool_or(defines_entity & in_newer)
    exists_in_older = bool_or(defines_entity & in_older)
    change_type = (
        when(exists_in_newer & ~exists_in_older, "added")
        .when(exists_in_older & ~exists_in_newer, "removed")
        .when(exists_in_newer & bool_or(in_newer != in_older), "changed")
    )
    changes = (
        union_tables(
            _extract_entity_records(archives, exploded_pairs, spec)
            for spec in _COMPARISON_SPECS
        )
        .groupBy("newer_id", "entity", "entity_id", "lists", "fact")
        .agg(bool_or(is_newer).alias("in_newer"), bool_or(~is_newer).alias("in_older"))
        .groupBy(col("newer_id").alias("archive_id"), "entity", "entity_id")
        .agg(change_type.alias("change"))
        .filter(col("change").isNotNull())
    )
    return version_pairs.join(changes, "archive_id").select(
        *version_pairs.columns, "entity", "entity_id", "change"
    )


def _extract_entity_records(
    archives: UnpackedArchives, exploded_pairs: DataFrame, spec: _ComparisonSpec
) -> DataFrame:
    id_col = f"{spec.entity}_id"
    records = parse_blocks(
        archives.blocks(spec.member).join(exploded_pairs, "archive_id"),
        [id_col, *spec.fields],
    )
    return records.select(
        "newer_id",
        "archive_id",
        lit(spec.entity).alias("entity"),
        col(id_col).alias("entity_id"),
        lit(spec.lists).alias("lists"),
        array(*spec.fields).alias("fact"),
    )
