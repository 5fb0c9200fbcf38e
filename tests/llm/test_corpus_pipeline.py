"""The corpus pipeline on documents that the tests make up: each stage's decisions, and the whole run."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = {"en": "the and of to in is that it was for on with", "de": "der die und das ist nicht ein zu mit auf den von"}
ITEM = "which of these rivers is the longest one in the whole northern half of the country"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    draw = random.Random(8)
    texts = [(i, " ".join(draw.choices(WORDS[lang].split(), k=60)) + f" number{i}", lang) for i, lang in enumerate(["en", "de"] * 60)]
    copied = texts[0][1]
    texts += [(200, copied, "en"), (201, copied + " more", "en"), (202, f"{texts[2][1]} {ITEM} {texts[4][1]}", "en"), (203, "12 34 !", "en"),
              (204, None, None), (205, "", "en")]
    rows = [(i, text, lang, "ab"[i % 2], len(text or "")) for i, text, lang in texts]
    path = f"file://{tmp_path_factory.mktemp('corpus')}"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_drop_what_they_are_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {r["doc_id"] for r in docs.select("doc_id").collect()}
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == COLUMNS
        dropped[name] = everything - {r["doc_id"] for r in kept.select("doc_id").collect()}
        assert stage(spark, docs.where("false"), folder).count() == 0
    assert dropped == {"language": {203, 204, 205}, "near_duplicates": {200, 201}, "benchmark_items": {202}}


def test_whole_run_writes_tokens_of_what_is_left(spark, folder):
    found = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert {r["doc_id"] for r in found} <= set(range(120)) and len({r["doc_id"] for r in found}) > 60
    end = 0
    for r in found:
        assert r["start"] == end
        end += r["n_tokens"]
