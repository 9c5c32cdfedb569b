"""Named queries: functions that take a Spark session and a data directory and return a DataFrame.

A query that wraps a job runs it and writes its outputs to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from timepoint.plans import (
    feeds,
    geography,
    journeys,
    live,
    operations,
    predictions,
    priorities,
    punctuality,
    timetable,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feeds,
    timetable,
    punctuality,
    priorities,
    operations,
    journeys,
    geography,
    live,
    predictions,
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL, if any, expanding each ``{other}`` placeholder from that SQL file."""
    sql_file = files(__name__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return re.sub(
        r"\{([a-z_/]+)\}",
        lambda match: f"(\n{sql_definition(match[1])})",
        sql_file.read_text(encoding="utf-8"),
    )
