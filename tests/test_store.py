"""TableStore updates are atomic across tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from timepoint.errors import MissingInputError, OutputConflictError
from timepoint.sources.store import TableStore

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 11, day) for day in (3, 4, 5))
ROWS = [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), (None, 4)]


def make_df(spark, *rows):
    return spark.createDataFrame(rows, "day date, n int")


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.update(batch=1) as update:
        update.replace("counts", make_df(spark, *ROWS), "day")
    return store


def test_replace_parts_overwrites_or_clears_only_listed_partitions(spark, store):
    unchanged_files = store.read("counts", [WEDNESDAY, None]).inputFiles()
    with store.update() as update:
        update.replace_parts(
            "counts", make_df(spark, (MONDAY, 10)), "day", [MONDAY, TUESDAY]
        )
    assert_same_rows(store.read("counts"), [(MONDAY, 10), (WEDNESDAY, 3), (None, 4)])
    assert store.days("counts") == [MONDAY, WEDNESDAY]
    assert store.read("counts", [WEDNESDAY, None]).inputFiles() == unchanged_files


def test_append_returns_only_new_rows(spark, store):
    with store.update() as update:
        assert_same_rows(
            update.append("counts", make_df(spark, (MONDAY, 5)), "day"), [(MONDAY, 5)]
        )
    assert_same_rows(store.read("counts", [MONDAY]), [(MONDAY, 1), (MONDAY, 5)])


def test_uncommitted_update_is_not_visible_to_readers(spark, store, tmp_path):
    with pytest.raises(InterruptedError), store.update(batch=2) as update:
        update.replace("counts", make_df(spark))
        update.replace("other", make_df(spark))
        raise InterruptedError
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert_same_rows(reader.read("counts"), ROWS)
        assert reader.mark("batch") == 1
        with pytest.raises(MissingInputError):
            reader.read("other")
    assert [
        Path(folder).name.partition("-")[0] for folder in store.superseded_folders()
    ] == ["counts", "other"]


def test_concurrent_update_raises_conflict(spark, store, tmp_path):
    with pytest.raises(OutputConflictError), store.update() as stale_update:
        stale_update.replace("counts", make_df(spark, (MONDAY, 7)))
        with TableStore(spark, str(tmp_path)).update() as concurrent_update:
            concurrent_update.replace("counts", make_df(spark, (MONDAY, 8)))
    assert_same_rows(TableStore(spark, str(tmp_path)).read("counts"), [(MONDAY, 8)])


def test_accumulate_compacts_partitions_at_append_limit(spark, store, monkeypatch):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").cast("int").alias("n"))

    monkeypatch.setattr("timepoint.sources.store._MAX_APPENDS", 2)
    for expected in ([(MONDAY, 1), (MONDAY, 5)], [(MONDAY, 11)]):
        with store.update() as update:
            update.accumulate("counts", make_df(spark, (MONDAY, 5)), "day", sum_by_day)
        assert_same_rows(store.read("counts"), [*expected, *ROWS[1:]])
    assert store.mark("batch") == 1
