import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMA, make_documents
from tests.support import assert_same_rows, select
from timepoint.llm import queries
from timepoint.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicates,
    build_history_index,
    match_new_documents,
)
from timepoint.llm.perfect_hash import DigestIndex, PerfectHash
from timepoint.llm.tables import sha256

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a \t\n b",
    " a b",
    "A b",
    "a\xa0b",
    "a c",
    "a\rc",
    " ",
    *EDGE_CASE_TEXTS,
    "late",
    "late",
]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 1000, 50_000])
def test_hash_is_perfect_and_minimal(n_keys):
    keys = np.random.default_rng(n_keys).integers(
        2**64, size=(n_keys, 4), dtype=np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 8 * len(perfect_hash.bits) <= 3.6 * n_keys + 32


def test_keys_differing_only_in_last_word_get_distinct_slots():
    keys = np.zeros((500, 4), np.uint64)
    keys[:, 3] = np.arange(500)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(500))


def test_index_lookup_matches_only_indexed_digests(spark):
    digests_df = spark.range(3000).select(
        col("id").alias("doc_id"), sha256(col("id").cast("string")).alias("digest")
    )
    index = DigestIndex.build(digests_df.filter("doc_id < 1000"), digests_per_shard=50)
    result_df = index.look_up(digests_df, probes_per_task=40).select("doc_id", "winner")
    assert index.shards.count() == 20
    assert_same_rows(result_df, [(i, i if i < 1000 else None) for i in range(3000)])


@pytest.mark.parametrize("history_up_to", [None, -1, 1000])
def test_duplicates_do_not_depend_on_history_cutoff(spark, history_up_to):
    result_df = find_duplicates(make_documents(spark, TEXTS), history_up_to)
    assert_same_rows(
        result_df.drop("digest"), brute_force_exact_dedup(enumerate(TEXTS))
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = find_duplicates(
        make_documents(spark, TEXTS),
        digest=lambda text: sha256((length(text) % 2).cast("string")),
    )
    assert_same_rows(
        result_df.drop("digest"), brute_force_exact_dedup(enumerate(TEXTS))
    )


def test_handles_skewed_duplicate_group(spark, many_tasks):
    texts = [
        f"text {i}" if i % 3 else "the" + " " * (1 + i % 7) + "same"
        for i in range(3000)
    ]
    assert_same_rows(
        find_duplicates(make_documents(spark, texts, 8)).drop("digest"),
        brute_force_exact_dedup(enumerate(texts)),
    )


def test_duplicate_rows_are_counted_and_dropped(spark):
    rows = [
        (2, "a", "en", "s"),
        (2, "a", "en", "s"),
        (1, "b", None, None),
        (3, "a", "de", "t"),
        (None, "c", "en", "s"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert_same_rows(
        find_duplicates(docs).drop("digest"),
        brute_force_exact_dedup(row[:2] for row in rows[:4]),
    )
    assert_same_rows(drop_exact_duplicates(docs), [rows[0], rows[2]])


def test_rows_with_same_id_are_deduplicated_by_text(spark, many_tasks):
    expected = [
        (1, "a", "en", "s"),
        (2, "b", "en", "s"),
        (2, "c", None, None),
        (4, "d", "en", "s"),
    ]
    duplicates = [
        (2, "a", "en", "s"),
        (3, "b", "en", "s"),
        (3, "c", "en", "s"),
        *[expected[3]] * 50,
    ]
    assert_same_rows(
        drop_exact_duplicates(spark.createDataFrame([*duplicates, *expected], SCHEMA)),
        expected,
    )


def test_unique_ids_avoid_shuffling_and_rehashing_texts(spark):
    rows = [(1, "a", "en", "s"), (2, "a", "en", "s"), (3, "b", None, None)]
    deduped_df = drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "sha2" not in plan
    assert_same_rows(deduped_df, [rows[0], rows[2]])


def test_persisted_index_supports_incremental_dedup(spark, tmp_path):
    history_docs = spark.createDataFrame(
        [(10, "seen"), (11, "seen"), (12, "other")], "doc_id long, text string"
    )
    new_docs = spark.createDataFrame(
        [(1, "seen"), (2, "new  one"), (3, "new one")], history_docs.schema
    )
    build_history_index(history_docs).shards.write.parquet(str(tmp_path / "index"))
    loaded_index = DigestIndex(spark.read.parquet(str(tmp_path / "index")))
    assert_same_rows(
        match_new_documents(new_docs, history_docs, loaded_index),
        [(1, 10), (2, 2), (3, 2)],
    )


def test_digest_is_computed_from_normalized_text(spark):
    assert (
        find_duplicates(make_documents(spark, ["é \n b\t"])).first().digest
        == hashlib.sha256("é b ".encode()).digest()
    )


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.exact_copies(spark, sample),
        select(sample, queries.sql_definition("exact_copies")),
    )
