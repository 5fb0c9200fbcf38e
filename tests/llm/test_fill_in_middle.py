"""Rearranged texts against plain string operations, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from outletlens.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\t ", "one", " one ", "a<", "<S", "x <M> y", "é\U0001f600 ü\n", "word " * 9000, "longword" * 900, "   "]


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    draw = random.Random(7)
    made = ["".join(draw.choices(["a", "é", "\U0001f600", " ", "\n", "<", "P>"], k=draw.randint(1, 60))) for _ in range(300)]
    return dict(enumerate(ODD * 20 + made)) | {None: "no id here"}


def expected(doc_id: int | None, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_units_and_restored(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts.items()],
                                 "doc_id long, text string, form string, output string")
    found = fill_in_middle.fill_in_middle(docs).withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form")))
    rows = found.collect()
    assert len(rows) == len(texts) and {"plain", "psm", "spm"} == {r["form"] for r in rows}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], text)
        assert r["restored"] == text


@pytest.mark.parametrize("block", [1, 3, 64])
def test_every_place_in_a_text(monkeypatch, block):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", block)
    text = "aé \U0001f600\U0001f600  b\n\nlonger-word c " * 5
    raw = np.frombuffer(text.encode(), np.uint8)
    index = fill_in_middle.TextIndex(raw, fill_in_middle.unit_ends(raw, np.array([0, len(raw)])))
    units = UNIT.findall(text)
    for k in range(len(units) + 1):
        before = "".join(units[:k])
        assert index.place(k) == (len(before.encode()), len(before))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d")] * 3, "doc_id long, text string")
    assert len(fill_in_middle.fill_in_middle(docs, rate=100).distinct().collect()) == 1
    assert fill_in_middle.fill_in_middle(docs, rate=100).count() == 3
    assert fill_in_middle.fill_in_middle(docs.where("false")).count() == 0
