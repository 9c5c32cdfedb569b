import re
import string
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, select
from timepoint.llm import queries, superminhash
from timepoint.llm.arrays import mix64, lengths_to_offsets
from timepoint.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_near_dedup(texts):
    shingles, component_ids = list(map(shingle_set, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            component_ids[a] != component_ids[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


def compute_reference_signature(elements, size):
    """Compute a SuperMinHash signature from each element's full permutation, without early termination."""
    signature = [2**64] * size
    for element in elements:
        permutation = list(range(size))
        for rank in range(size):
            hash_value = int(mix64(np.array([element]), rank)[0])
            swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | hash_value % 2**32
            )
    return signature


def test_early_termination_does_not_change_signatures():
    sets = [
        np.random.default_rng(n).integers(2**64, size=n, dtype=np.uint64)
        for n in (1, 200, 2, 9, 40)
    ]
    signatures = superminhash.compute_signatures(
        np.concatenate(sets), lengths_to_offsets(np.array(list(map(len, sets)))), 16
    )
    assert signatures.tolist() == [
        compute_reference_signature(elements, 16) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(
        2**64, size=(1500, 40), dtype=np.uint64
    )
    signatures_a, signatures_b = (
        superminhash.compute_signatures(s.ravel(), np.arange(1501) * 30, 128)
        for s in (elements[:, :30], elements[:, 10:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * (0.5 * 0.5 / 128)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    texts = [
        " ".join(part)
        for part in (words[:61], words[:79], words, other_words, other_words[:78])
    ]
    rows_by_id = collect_by_doc_id(find_near_duplicates(make_documents(spark, texts)))
    assert [
        (rows_by_id[doc_id].n_shingles, rows_by_id[doc_id].component_id)
        for doc_id in range(5)
    ] == [
        *((57, 0), (75, 0), (100, 0)),
        *((100, 3), (74, 4)),
    ]


def test_matches_brute_force_on_edge_case_texts(spark):
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\nwords",
        "Été",
        "été",
        "again " * 5,
        "again " * 4,
        long_text,
        replace_random_words(long_text, 2, 300),
    ]
    assert_same_rows(
        find_near_duplicates(make_documents(spark, texts)).drop("digest"),
        brute_force_near_dedup(texts),
    )


@pytest.mark.parametrize("block_shingles", [1 << 16, 1500])
def test_matches_brute_force_on_large_sparse_cluster_and_shared_boilerplate(
    spark, many_tasks, block_shingles
):
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    texts = [
        *(replace_random_words(base_text, i, 4 - i % 4) for i in range(150)),
        *(f"{boilerplate} {generate_text(100 + i, 14 + i % 9)}" for i in range(90)),
        *(
            f"{boilerplate} {generate_text(100 + i, 14 + i % 9)} more"
            for i in range(60, 70)
        ),
        *[replace_random_words(base_text, 7, 1)] * 100,
    ]
    result_df = find_near_duplicates(
        make_documents(spark, texts, 8), SimilarityConfig(block_shingles=block_shingles)
    )
    assert_same_rows(result_df.drop("digest"), brute_force_near_dedup(texts))


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    canonical_row = (4, text, "en", "s")
    blank_rows = [(6, None, None, None), (7, "", "en", "s")]
    rows = [
        canonical_row,
        canonical_row,
        (5, replace_random_words(text, 1, 1), "de", None),
        (None, "alone", "en", "s"),
        *blank_rows,
    ]
    assert_same_rows(
        drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)),
        [canonical_row, *blank_rows],
    )


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.near_copies(spark, sample),
        select(sample, queries.sql_definition("near_copies")),
    )
