"""Secrets in texts that the tests make up: fixed formats against their patterns, and random strings against plain ones."""

from __future__ import annotations

import random
import re
import string

import pytest

from outletlens.llm import secret_scan

PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
     lambda m: len(m[2]) >= 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
]
# Invented credentials: none of them opens anything.
CODE = """def connect(settings):
    client = Client(host=settings.host, user=settings.user)
    client.headers["Authorization"] = "Bearer {}"
    return client.get_access_token_for_user(settings.default_user_name_2)
"""


@pytest.fixture(scope="module")
def random_key() -> str:
    return "".join(random.Random(3).choices(string.ascii_letters + string.digits, k=36))


def test_fixed_formats_match_their_patterns(spark):
    texts = ["token=secret:abcdefgh", "PassWord : 'hunter2hunter2' api_key=\"short\" apikey=long.enough", "AKIAAKIA AKIA" + "A1" * 6,
             "0123456789abcdef" * 2 + "g" + "a" * 31, "ſecret=abcdefghijk", "é" * 40 + " token= x=12345678", None, "", "a" * 5000,
             "secret=" * 2000, "token " * 2000 + "AKIA" * 2000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    found = {r["doc_id"]: r["secrets"] for r in secret_scan.find_secrets(docs, b"").collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, fits) in enumerate(PATTERNS)
                       for m in pattern.finditer(text or "") if fits(m))
        assert [(s["start"], s["kind"], s["end"]) for s in found[i] if s["kind"] != "novel"] \
            == [(a, PATTERNS[k][0], b) for a, k, b in spans]


def test_random_strings_are_told_from_identifiers(spark, random_key):
    rows = [(i, CODE.format("settings.access_token_of_user_1")) for i in range(20)] + [(20, CODE.format(random_key)), (21, random_key)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    dictionary = secret_scan.learn_identifiers(docs)
    assert b"settings" in dictionary and random_key.encode() not in dictionary
    found = {r["doc_id"]: r["secrets"] for r in secret_scan.find_secrets(docs, dictionary).collect()}
    at = CODE.index("{}")
    assert [(s["kind"], s["start"], s["end"]) for s in found.pop(20)] == [("novel", at, at + len(random_key))]
    assert not any(found.values())


def test_a_secret_that_many_texts_repeat_is_still_news(spark, random_key):
    docs = spark.createDataFrame([(i, f"the credential is {random_key} and again {random_key}") for i in range(50)],
                                 "doc_id long, text string")
    found = secret_scan.find_secrets(docs, secret_scan.learn_identifiers(docs)).collect()
    assert all([s["kind"] for s in r["secrets"]] == ["novel"] * 2 for r in found)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "token: abcdefgh1")] * 3, "doc_id long, text string")
    assert [len(r["secrets"]) for r in secret_scan.find_secrets(docs, secret_scan.learn_identifiers(docs)).collect()] == [1] * 3
    empty = docs.where("false")
    assert secret_scan.find_secrets(empty, secret_scan.learn_identifiers(empty)).count() == 0
