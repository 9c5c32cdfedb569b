import random
import re
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    generate_text,
)
from timepoint.llm import queries
from timepoint.llm.licenses import find_licenses, load_standard_templates


def bigrams(text):
    return Counter(pairwise(re.findall(r"[a-z0-9]+", text.lower())))


def dice(a, b):
    return (
        2
        * (bigrams(a) & bigrams(b)).total()
        / (bigrams(a).total() + bigrams(b).total())
    )


def test_identifies_each_template_embedded_in_text(spark):
    templates = [
        (name, text.strip())
        for name, texts in load_standard_templates().items()
        for text in texts
    ]
    rows_by_id = collect_by_doc_id(
        find_licenses(
            make_documents(
                spark,
                [
                    f"Été. {generate_text(1, 9)}\n{text}\n{generate_text(2, 9)}"
                    for _, text in templates
                ],
            )
        )
    )
    for doc_id, (name, text) in enumerate(templates):
        matches = [
            (
                match.license,
                rows_by_id[doc_id].text[match.start : match.end],
                match.dice,
            )
            for match in rows_by_id[doc_id].licenses
        ]
        assert matches == [(name, text, 1.0)]


def test_detection_tolerates_layout_case_spelling_and_small_edits(spark):
    mit_text = load_standard_templates()["MIT"][-1]
    texts = [
        "\n".join(f" * {line.upper()}" for line in mit_text.splitlines()),
        replace_random_words(mit_text, 1, 8),
    ]
    rows_by_id = collect_by_doc_id(
        find_licenses(make_documents(spark, [*texts, "released under the MIT licence"]))
    )
    assert [rows_by_id[doc_id].license for doc_id in range(3)] == ["MIT"] * 3
    assert [rows_by_id[doc_id].dice for doc_id in range(3)] == pytest.approx(
        [1, dice(mit_text, texts[1]), 1]
    )


def test_detects_multiple_notices_in_long_text(spark):
    text = (
        "All rights reserved. "
        + f"{generate_text(1, 12)}.\n" * 5000
        + "Licensed under CC BY-NC 4.0.\n" * 500
    )
    [row] = find_licenses(make_documents(spark, [text])).collect()
    assert [match.license for match in row.licenses] == [
        "LicenseRef-All-Rights-Reserved",
        *["CC-BY-NC-4.0"] * 500,
    ]
    assert row.license == "CC-BY-NC-4.0"


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    templates = {f"T{size}": [generate_text(size, size)] for size in (6, 12, 25, 60)}

    def make_variant(seed):
        words = replace_random_words(
            rng.choice([*templates.values()])[0], seed, rng.randint(0, 3)
        ).split()
        words = (
            words[rng.randint(0, 3) :] + generate_text(seed, rng.randint(0, 6)).split()
        )
        return "".join(word + rng.choice("    \n") for word in words)

    texts = [
        f"{generate_text(-seed, 5)}\n{make_variant(seed)}\n{generate_text(seed + 1000, 5)}"
        for seed in range(1, 200)
    ]
    rows_by_id = collect_by_doc_id(
        find_licenses(make_documents(spark, texts), templates)
    )
    for doc_id, text in enumerate(texts):
        lines = text.splitlines()
        passages = (
            " ".join(lines[start : end + 1])
            for start, end in combinations_with_replacement(range(len(lines)), 2)
        )
        expected = {
            name
            for passage in passages
            for name, [template] in templates.items()
            if dice(passage, template) >= 0.8
        }
        assert {match.license for match in rows_by_id[doc_id].licenses} == expected
        assert all(
            m.dice == dice(text[m.start : m.end], templates[m.license][0])
            for m in rows_by_id[doc_id].licenses
        )


def test_template_ties_are_broken_by_license_name(spark):
    result_df = find_licenses(
        make_documents(spark, ["free for all"]),
        {"B": ["Free for all."], "A": ["free, for all", "x"]},
    )
    assert result_df.first().license == "A"


@pytest.mark.parametrize("templates", [None, {}])
def test_edge_case_and_unrelated_texts_match_no_license(spark, templates):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "The river under the bridge is licensed for fishing.",
            "Reserved seats.",
        ],
    )
    assert all(
        tuple(row)[-3:] == (None, 0.0, [])
        for row in find_licenses(docs, templates).collect()
    )


def test_query_detects_notices_in_sample_data(spark, sample, sample_texts):
    notices = {
        "MIT": "Released under the MIT License.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    }
    rows_by_id = collect_by_doc_id(queries.license_notices(spark, sample))
    assert any(row.licenses for row in rows_by_id.values())
    for doc_id, text in enumerate(sample_texts):
        detected_licenses = {match.license for match in rows_by_id[doc_id].licenses}
        assert detected_licenses >= {
            name for name, notice in notices.items() if notice in text.splitlines()
        }
        assert not detected_licenses or re.search("(?i)licen|rights", text)
