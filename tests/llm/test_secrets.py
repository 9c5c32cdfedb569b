"""Tests for secret detection. All credentials in this file are fake."""

import hashlib
import random
import re
import string

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents
from timepoint.llm import queries
from timepoint.llm.secrets import find_secrets


def scan_texts(spark, texts):
    results = collect_by_doc_id(
        find_secrets(
            make_documents(spark, texts),
            queries.vocabulary_path(queries.BYTE_RANKS_FILE),
        )
    )
    return [
        [tuple(finding) for finding in results[n].secrets] for n in range(len(texts))
    ]


def find_known_secret_patterns(text):
    keywords = "|".join(("password", "passwd", "secret", "token", "apikey", "api_key"))
    keyword_pattern = re.sub(
        "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", keywords
    )
    assignments = re.finditer(
        rf"""(?:{keyword_pattern})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    findings = [
        ("assign", *match.span()) for match in assignments if len(match[1]) >= 12
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_known_pattern_boundary_cases(spark):
    cases = {
        "Password = 'twelve.chars'": [("assign", 0, 24)],
        "token:eleven.char": [],
        "token=secret = twelve.chars": [],
        "to\N{KELVIN SIGN}en=twelve.chars": [],
        "🙂 AKIA" + "Z" * 14: [("access", 2, 20)],
        "AKIA" + "Z" * 13: [],
        "x" + "a" * 16 + " " + "b" * 15: [("hex", 1, 17)],
        'API_KEY": "0123456789abcdef': [("assign", 0, 27), ("hex", 11, 27)],
        "words " * 50_000 + "f" * 16: [("hex", 300_000, 300_016)],
    }
    assert scan_texts(spark, list(cases)) == list(cases.values())


def test_detects_random_strings_by_tokenization(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    results = scan_texts(spark, [f"use {key}." for key in keys])
    assert sum(findings == [("random", 4, 36)] for findings in results) >= 196


def test_does_not_flag_digests_identifiers_or_words(spark):
    non_secrets = [
        "3f2b8c1e-9a47-4d5b-b6c0-71e8d2a9f304",
        "request-3F2B8C1E-9A47-4D5B-B6C0-71E8D2A9F304",
        hashlib.sha256(b"made up").hexdigest().upper(),
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7",
        "AbstractSingletonProxyFactoryBean",
        "MAX_RETRY_COUNT_PER_REQUEST",
        "getXByIdOrNameInUseAtAll",
        "usr/local/share/applications/v2",
        "Donaudampfschifffahrtsgesellschaft",
        "2025-11-01_2025-11-28_0001",
    ]
    assert scan_texts(spark, non_secrets) == [[]] * len(non_secrets)


def test_finds_no_secrets_in_edge_case_texts(spark):
    assert scan_texts(spark, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)


def test_secret_spans_match_brute_force(spark, sample, sample_texts):
    results = collect_by_doc_id(queries.secret_spans(spark, sample))
    assert any(row.spans for row in results.values())
    for doc_id, text in enumerate(sample_texts):
        row, findings = results[doc_id], find_known_secret_patterns(text)
        expected_spans = [":".join(map(str, finding)) for finding in findings]
        kinds = [finding[0] for finding in findings]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(kinds.count, ("assign", "access", "hex"))
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected_spans
