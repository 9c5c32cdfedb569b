import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tests.llm.corpora import SCHEMA
from tests.support import assert_same_rows
from timepoint.llm import queries
from timepoint.llm.mixing import MixConfig, plan_mix


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 500 + ["Zed", "", "é", None, "\U0001d400", "Ａ"] * 80 + ["tiny"] * 3
    )
    rows = [
        (doc_id, "word\t" * rng.randint(0, 20), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame([*rows, (2000, None, None, "blank")], SCHEMA)


def compute_redistributed_targets(sizes, budget=1.5):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source, share in shares.items()
                if share > 2 * sizes[source]
            }
        ):
            return capped_targets | shares
        capped_targets |= newly_capped


def totals(rows, column):
    sums = Counter()
    for row in rows:
        sums[row.source] += row[column]
    return sums


def assert_near_targets(rows):
    sizes = totals(rows, "size")
    sampled_sizes = totals(rows, "taken")
    max_doc_size = max(row.size for row in rows)
    targets = compute_redistributed_targets(sizes)
    assert all(row.source_size == sizes[row.source] for row in rows)
    assert all(row.target == pytest.approx(targets[row.source]) for row in rows)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_size
        for source, target in targets.items()
    )
    assert 0 <= 1.5 * sizes.total() - sampled_sizes.total() < max_doc_size


def test_mix_approximates_source_targets_and_is_deterministic(docs, many_tasks):
    rows = plan_mix(docs, queries.TRAINING_MIX_CONFIG).usage().collect()
    assert_near_targets(rows)
    assert_same_rows(
        plan_mix(
            docs.orderBy(desc("doc_id")).repartition(5), queries.TRAINING_MIX_CONFIG
        ).usage(),
        rows,
    )


def test_schedule_matches_sequential_weighted_fair_queuing(docs, many_tasks):
    mix = plan_mix(docs, MixConfig({"hot": 4, "é": 0.5}, budget=1.2, max_epochs=3))
    queues = {}
    for row in mix.queue.orderBy("source_no", "draw").collect():
        queues.setdefault(row.document.source, []).append(row.document)
    queues = {source: queue * 3 for source, queue in queues.items()}
    budget = 0.4 * sum(doc.size for queue in queues.values() for doc in queue)
    sampled_sizes = Counter()
    expected_docs = []
    while True:
        active_sources = (source for source, queue in queues.items() if queue)
        source = min(
            active_sources,
            key=lambda name: (sampled_sizes[name] + queues[name][0].size)
            / {"hot": 4, "é": 0.5}.get(name, 1),
        )
        if sampled_sizes.total() + queues[source][0].size > budget:
            break
        expected_docs.append(queues[source].pop(0))
        sampled_sizes[source] += expected_docs[-1].size

    mixed_df = mix.take(docs, position="place").orderBy("place")
    assert mixed_df.columns == [*docs.columns, "place"]
    assert [(row.place, row.doc_id) for row in mixed_df.collect()] == [
        (i, doc.doc_id) for i, doc in enumerate(expected_docs, 1)
    ]


def test_handles_duplicate_rows_null_ids_and_budget_exceeding_available_data(spark):
    rows = [
        (1, "a b", None, "s"),
        (1, "a b", None, "s"),
        (None, "c\xa0d", None, None),
        (2, None, None, "s"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = plan_mix(docs, MixConfig((1,), budget=5, max_epochs=2))
    expected = [
        (1, 2, 4, 8.0, 4, "s"),
        (1, 2, 4, 8.0, 4, "s"),
        (None, 1, 1, 2.0, 2, None),
        (2, 0, 4, 8.0, 0, "s"),
    ]
    assert_same_rows(mix.usage(), expected)
    assert_same_rows(mix.take(docs), rows * 2)


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": {"a": 0}}, {"weights": (1,), "max_epochs": 0}],
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)


def test_query_runs_without_python_workers(spark, sample, sample_texts, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-python-here")
    rows = queries.source_mix(spark, sample).orderBy("doc_id").collect()
    assert [row.size for row in rows] == [
        len(text.encode().split()) for text in sample_texts
    ]
    assert_near_targets(rows)
