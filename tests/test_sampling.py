"""Samples and synthetic events are exact in size, unbiased, and independent of input partitioning."""

import math
from collections import Counter
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, desc, when

from tests import networks
from tests.support import assert_same_rows, select
from timepoint.analysis import audit, synthetic
from timepoint.errors import EmptyInputError
from timepoint.jobs.event_files import generate_events
from timepoint.jobs.loading import load_delay_files
from timepoint.operators.sampling import take_exact_sample, select_sample_candidates
from timepoint.plans import timetable
from timepoint.sources.network import Network
from timepoint.sources.schemas import EVENT_COLUMNS

POPULATION_SQL = "SELECT trip_id, stop_id, arrival_time, route_id FROM stop_times JOIN trips USING (trip_id)"


def shares(values):
    counts = Counter(values)
    return {value: count / counts.total() for value, count in counts.items()}


def assert_shares_near(observed, expected, sample_size):
    assert observed.keys() <= expected.keys()
    assert max(
        abs(observed.get(value, 0) - share) for value, share in expected.items()
    ) < 2.5 / math.sqrt(sample_size)


def test_sample_is_representative_subset_of_population(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    population = select(data_dir, POPULATION_SQL)
    sampled_rows = [
        tuple(row) for row in timetable.sample_arrivals(spark, data_dir).collect()
    ]
    assert len(sampled_rows) == 20_000
    assert not Counter(sampled_rows) - Counter(population)
    for key_fn in (
        lambda row: row[1],
        lambda row: row[3],
        lambda row: row[0] < "2",
        lambda row: (row[2] or "") < "12",
    ):
        assert_shares_near(
            shares(map(key_fn, sampled_rows)),
            shares(map(key_fn, population)),
            len(sampled_rows),
        )


def test_sample_returns_all_rows_of_small_population(spark, messy):
    assert_same_rows(
        timetable.sample_arrivals(spark, messy), select(messy, POPULATION_SQL)
    )


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(450_000).select(
        when(col("id") >= 150_000, col("id")).alias("value")
    )
    sampled_rows = take_exact_sample(
        select_sample_candidates(df, 450_000, 150_000, 3000, seed=1), 3000
    ).collect()
    assert len({row.row_key for row in sampled_rows}) == 3000
    assert_shares_near(
        shares(row.value is None for row in sampled_rows),
        {True: 1 / 3, False: 2 / 3},
        3000,
    )


def test_rows_are_pruned_before_shuffle_without_changing_sample(spark):
    df = spark.range(300_000).select((col("id") % 100_000).alias("value"))
    pruned_df, unpruned_df = (
        select_sample_candidates(df, 300_000, max_copies, 500, seed=1)
        for max_copies in (3, 300_000)
    )
    plan_below_count = (
        pruned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("partial_count")[2]
        .splitlines()
    )
    assert any(
        "Filter" in line and "xxhash64" in line for line in plan_below_count[1:3]
    )
    assert_same_rows(
        take_exact_sample(pruned_df, 500), take_exact_sample(unpruned_df, 500)
    )


def test_events_depend_on_seed_but_not_row_order_or_partitioning(spark, messy):
    network = Network(spark, messy)

    def generate_event_counts(stop_times, seed):
        return Counter(
            synthetic.generate_delay_events(
                synthetic.sample_arrivals(stop_times, network.trips, 100, seed), seed
            ).collect()
        )

    shuffled_df = network.stop_times.repartition(7).sortWithinPartitions(
        desc("stop_id")
    )
    assert generate_event_counts(network.stop_times, 42) == generate_event_counts(
        shuffled_df, 42
    )
    assert generate_event_counts(network.stop_times, 42) != generate_event_counts(
        network.stop_times, 43
    )


def test_events_follow_delay_class_distribution(spark, sample):
    normal_cdf = [0.0, *(NormalDist().cdf(delay + 0.5) for delay in range(-2, 3)), 1.0]
    expected_shares = {
        ("on_time", delay): 0.6 * (normal_cdf[delay + 3] - normal_cdf[delay + 2])
        for delay in range(-2, 4)
    }
    expected_shares |= {
        (reason, delay): 0.25 / 10
        for reason in ("vehicle_late", "connection_wait")
        for delay in range(1, 6)
    }
    expected_shares |= {
        (reason, delay): 0.1 / 48
        for reason in ("signal_failure", "infrastructure_issue", "congestion")
        for delay in range(5, 21)
    }
    expected_shares |= {("early_departure", delay): 0.05 / 5 for delay in range(-5, 0)}

    events = timetable.synthetic_delay_events(spark, sample)
    observed = Counter((row.reason, row.delay_min) for row in events.collect())
    assert observed.keys() == expected_shares.keys() and observed.total() == 20_000
    chi_square = sum(
        (observed[outcome] - 20_000 * share) ** 2 / (20_000 * share)
        for outcome, share in expected_shares.items()
    )
    assert chi_square < 110, "beyond the 99.9th percentile for 68 degrees of freedom"
    assert all(
        row.shifted_arrival == row.actual_arrival
        for row in audit.check_arrival_consistency(events).collect()
    )


def test_load_delay_files_accepts_exported_events(spark, messy, tmp_path):
    events = generate_events(spark, messy, str(tmp_path), size=None)
    loaded_df = load_delay_files(
        spark, str(tmp_path / "delays_sample"), str(tmp_path / "warehouse")
    )
    assert events.count() == len(select(messy, POPULATION_SQL))
    assert_same_rows(loaded_df.select(*EVENT_COLUMNS), events.replace("", None))


def test_event_generation_raises_without_arrivals_to_sample(spark, tmp_path):
    network_dir = networks.write_network(
        tmp_path, stop_times=[("unknown trip",)], trips=[]
    )
    with pytest.raises(EmptyInputError, match="no arrival"):
        timetable.synthetic_delay_events(spark, network_dir)
