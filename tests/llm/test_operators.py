"""The training-data operators on small rows that the tests make up, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from outletlens import session
from outletlens.llm import (
    decontamination, fingerprints, html_extraction, language_id, line_dedup, lm_scoring, mixing, near_dedup, personal_data,
    token_files,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, block string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n", "end <|endoftext|>", "one", "One", "a  b\n\n", "x y é\U0001f600", "la " * 3000, "tail\r\n\tend "]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: odd ones, exact and near copies, and lines that many share."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(150)]
    texts = list(ODD)
    for _ in range(30):
        words = draw.choices(vocabulary, k=draw.randint(20, 60))
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 3)):
            copy = list(words)
            for i in draw.sample(range(len(copy)), draw.randint(0, 3)):
                copy[i] = draw.choice(vocabulary)
            texts.append(" ".join(copy) + draw.choice(["", "\n  A Line That Several Documents Share ", "\nshort"]))
    ids = draw.sample(range(-50, 1000), len(texts))
    return [(i, t, draw.choice(["en", None]), draw.choice(["a", "B", None, "é"]), 1, "clash", "clash", "clash")
            for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(frame) -> dict:
    found = frame.collect()
    assert len({r["doc_id"] for r in found}) == len(found)
    return {r["doc_id"]: r for r in found}


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(lower(text or ""))
        sets[doc_id] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    found = by_id(near_dedup.near_duplicates(docs, shingle_words=2))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} \
        == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_links_that_miss_the_centre_are_found():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 5, 40, 44, 500)]
    linked = near_dedup.similar_sets(sets, 80)
    assert np.argwhere(np.triu(linked, 1)).tolist() == [[0, 1], [2, 3]]


def test_lines_found_in_several_documents_stay_once(docs, rows):
    def key(line):
        return lower(line.strip("\t\n\x0b\x0c\r "))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    keeper = {k: max(v) for k, v in holders.items() if len(v) >= 3}
    assert keeper
    found = by_id(line_dedup.drop_repeated_lines(docs))
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), doc_id) == doc_id]
        assert tuple(found[doc_id]) == (doc_id, len(lines), len(lines) - len(kept), "\n".join(kept))


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64))
    assert sorted(line_dedup.PerfectHash(keys).slots(keys)) == list(range(len(keys)))


def test_scores_match_counts_and_the_model_predicts_copies(docs, rows):
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    counts = Counter()
    words = {i: [*WORD.findall(lower(t or "")), None] for i, t, *_ in rows}
    for i, tokens in words.items():
        if zlib.crc32(str(i).encode()) % 5 != 1:
            counts.update(tokens)
    n, v = sum(counts.values()), len(counts)
    found = by_id(lm_scoring.score_texts(docs, learn))
    for i, tokens in words.items():
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens))
    held = [r for r in found.values() if not r["learned"]]
    assert held and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_arcs_of_a_known_context_sum_to_one():
    pair, word, n, v = np.array([3, 1, 0]), np.array([5, 2, 3]), 10, 3
    total = (10 ** lm_scoring._log_weights(word, pair, np.full(3, 4), n, v)).sum(axis=0)
    unseen = 0.5 / (n + 0.5 * (v + 1))  # the mass left for unknown words
    assert total == pytest.approx(1 - unseen * (1 - lm_scoring.WEIGHTS))


def test_personal_data_matches_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a.b@c.de, x@y@z.org @n.o a@b", "1.2.3.4.5 300.1.1.1 01.02.03.004", "4111 1111 1111 1111 4111-1111-1111-1112",
             "call +1 (555) 010-9999 or +1 2", "ftp://joe:pw@host.example/x", "IBAN: GB82 WEST 1234 5698 7654 32 ok", None, "",
             "SSN 078-05-1120", "é" * 50 + " q@r.st", "9" * 5000, "1.1.1." * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(docs))
    expected = {
        "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
        "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}
    for i, text in enumerate(texts):
        spans = []
        for kind, pattern in expected.items():
            for m in pattern.finditer(text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                if kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")) or kind == "phone" and \
                        8 <= len(digits) <= 15 or kind == "card" and 16 <= len(digits) <= 19 and personal_data.luhn(digits):
                    spans.append(f"{kind}:{m.start()}:{m.end()}")
        assert found[i]["base_spans"] == ",".join(spans)
    assert (found[4]["n_login"], found[5]["n_iban"], found[8]["n_ssn"]) == (1, 1, 1)


def test_mix_meets_its_targets(docs, rows):
    found = by_id(mixing.mix_sources(docs))
    taken, targets = Counter(), {}
    for i, text, _, source, *_ in rows:
        r = found[i]
        assert r["size"] == len(WORD.findall(text or "")) and r["taken"] == r["size"] * len(r["positions"]) <= 3 * r["size"]
        assert all(0 <= p <= 1 for p in r["positions"])
        taken[source] += r["taken"]
        targets[source] = r["target"]
    sizes = {s: sum(r["size"] for r in found.values() if r["source"] == s) for s in targets}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    for s in sizes:  # documents are taken whole
        assert abs(taken[s] - targets[s]) <= max(r["size"] for r in found.values() if r["source"] == s) / 2


def test_mix_is_one_sequence_in_the_order_of_training(docs):
    copies = sorted((place, position, r["size"]) for r in mixing.mix_sources(docs).collect()
                    for place, position in zip(r["places"], r["positions"], strict=True))
    assert [place for place, *_ in copies] == list(range(1, len(copies) + 1))
    assert [position for _, position, _ in copies] == sorted(position for _, position, _ in copies)
    assert sum(size for *_, size in copies) == sum(r["taken"] for r in mixing.mix_sources(docs).collect()) > 0


def test_fingerprints_add_up_and_tell_edits(spark, docs, rows):
    texts = {i: t or "" for i, t, *_ in rows}
    order = sorted(texts, reverse=True)
    found = by_id(fingerprints.fingerprint_edits(docs))
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[after][:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i]["near_next"] == 1) == (sorted(texts[i].split("\n")) == sorted(texts[after].split("\n")))
    parts = spark.createDataFrame([("a\nb\nc", "c\na", "b")], "whole string, some string, rest string")
    for c in parts.columns:
        parts = fingerprints.with_fingerprint(parts, c, f"{c}_print")
    sums = parts.select(fingerprints.add(F.col("some_print"), F.col("rest_print")) == F.col("whole_print"),
                        fingerprints.subtract(F.col("whole_print"), F.col("rest_print")) == F.col("some_print")).first()
    assert tuple(sums) == (True, True)


def test_likeness_is_near_the_true_share(spark):
    rows = []
    for n in (10, 60, 300, 1000, 10_000):
        for share in (0.0, 0.5, 0.8, 0.95):
            for copy in range(4):
                one = [f"{n} {share} {copy} paragraph {i}" for i in range(n)]
                other = [*one[:round(n * share)], *[f"other {copy} {share} {i}" for i in range(n - round(n * share))]]
                rows.append((n, round(n * share) / n, "\n".join(one), "\n".join(other)))
    texts = spark.createDataFrame(rows, "n long, share double, one string, other string").repartition(8)
    for c in ("one", "other"):
        texts = fingerprints.with_fingerprint(texts, c, f"{c}_print")
    found = texts.select("n", "share", fingerprints.likeness(F.col("one_print"), F.col("other_print")).alias("likeness")).toPandas()
    errors = (found["likeness"] - found["share"]).abs()
    assert errors.groupby([found["n"], found["share"]]).mean().max() <= 0.1
    assert errors[found["share"] >= 0.5].max() <= 0.15


def test_next_document_with_uneven_ids(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "DOCUMENTS_PER_RANGE", 10)
    ids = [None, -(1 << 63), *range(100), *range(5000, 5100, 7), (1 << 63) - 1]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    found = {r["text"]: r["next_text"] for r in fingerprints.with_next_document(docs).collect()}
    order = [str(i) for i in reversed(ids)]
    assert found == dict(zip(order, order[1:] + order[:1], strict=True))


def test_token_files_give_back_what_the_tokenizer_makes(spark, docs, rows, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    token_files.write_token_files(docs, f"file://{tmp_path}/tokens", file)
    found, tokenizer, start = by_id(token_files.read_token_files(spark, f"file://{tmp_path}/tokens")), Tokenizer.from_file(file), 0
    for i, text, *_ in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("plain_text", [False, True])
def test_pieces_encode_like_whole_texts(monkeypatch, plain_text):
    monkeypatch.setattr(token_files, "CACHE_PIECES", 500)
    monkeypatch.setattr(token_files, "RUN_BYTES", 2000)
    parts = ["a", "B", "é", "ß", "×", "'s", "'", "'ll", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u2009",
             "\u3000", ".", ",", "!?", "5", "42", "漢", "\U0001f600", "…", "’", "²", "½", "<|endoftext|>", "ñ", "\x00", "long" * 20]
    draw = random.Random(1)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = plain_text
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in token_files.Encoder(file, plain_text).encode(pa.array(texts))] == expected


def test_edited_benchmark_items_are_found(spark):
    item = "which of these rivers is the longest one in the whole northern half of the country"
    texts = [f"so {item} is asked", f"so {item.replace('longest', 'longst').upper()}\nhere", "which of these rivers is short",
             None, "", item[:60] + " something else altogether", "x" * 5000 + item.replace(" ", "\n")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "so"), (7, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["distance"], r["start"], r["end"])
             for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert found == {(0, 7): (0, 3, 3 + len(item)), (1, 7): (1, 3, 2 + len(item)), (6, 7): (0, 5000, 5000 + len(item)),
                     (0, 9): (0, 0, 2), (1, 9): (0, 0, 2)}


def test_edited_item_that_repeats_a_piece_is_found():
    draw = random.Random(4)
    item = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=100))
    item = item[:55] + item[:11] + item[66:]  # nine pieces; the first one comes again as the sixth
    copy = list(item)
    for i in (5, 16, 27, 38, 49):
        copy[i] = "#"
    text = "." * 200 + "".join(copy) + "." * 200
    matcher = decontamination.ItemMatcher([(7, item)], decontamination.ERROR_RATE, decontamination.SHORT_CHARS)
    assert matcher.find(text) == [(7, 5, 200, 300)]


def test_short_benchmark_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "The answer is: Forty\nTwo."), (2, "forty twos"), (3, "an x = y2"), (4, "forty-two"), (5, "x = y")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, " forty two "), (2, "x = y"), (3, " "), (4, "")], "item_id long, text string")
    found = {tuple(r) for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert found == {(1, 1, 0, 15, 24), (5, 2, 0, 0, 5)}
    assert decontamination.without_benchmark_items(docs, items).count() == 5


def test_best_match_is_the_edit_distance():
    draw = random.Random(3)
    for _ in range(50):
        pattern, text = ("".join(draw.choices("ab", k=k)) for k in (draw.randint(1, 12), draw.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontamination.best_match(decontamination._masks(pattern), len(pattern), text)[0] == min(row)


def test_languages_are_told_apart(spark):
    # Made-up sentences of common words.
    words = {"en": "the and of to in is that it was for on with", "de": "der die und das ist nicht ein zu mit auf den von",
             "fr": "le la les et des est une dans que pour pas sur", "es": "el los las que una es con por para y se del"}
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=15)), lang) for i, lang in enumerate(list(words) * 60)]
    signs = ["\u2026" * 3, "\U0001f600 \U0001f601", "\u2014" * 20, "\u0661\u0662\u0663\u0664\u0665"]  # dots, faces, dashes, digits
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", "en"), (902, "", None),
                                  *[(910 + i, text, "en") for i, text in enumerate(signs)]],
                                 "doc_id long, text string, lang string")
    found = by_id(language_id.identify_languages(docs, language_id.learn_languages(docs, F.col("doc_id") % 3 != 1)))
    held_out = [found[i]["lang_pred"] == lang for i, _, lang in rows if i % 3 == 1]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, *range(910, 914))] == ["und"] * 7
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_model_of_many_languages_stays_small():
    listed = [code for codes in language_id.FAMILIES.values() for code in codes.split()]
    codes = [*listed, *(f"x{i}" for i in range(20))]
    model = language_id.LanguageModel({code: [f"{code} {code * 2} {code * 3}"] for code in codes})
    assert len(codes) > 100 and sum(m.nbytes for m in model.machines) < 200e6
    unlisted = language_id.LanguageModel({f"x{i}": [f"{chr(97 + i % 26)}{chr(97 + i // 26)} " * 5] for i in range(60)})
    assert len(unlisted.machines) == 60


def test_wrong_labels_and_unknown_languages(spark):
    # Made-up sentences of common words; one has a wrong label, and one is in a language that no other has.
    words = {"en": "the and of to in is that it was for on with", "de": "der die und das ist nicht ein zu mit auf den von"}
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=40)), lang) for i, lang in enumerate(list(words) * 200)]
    odd = [(900, " ".join(words["en"].split() * 4), "de"), (901, "это предложение на другом языке " * 5, None),
           (902, " ".join(words["de"].split() * 4), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert (found[900], found.get(901), found[902]) == ("en", None, "de")
    assert sum(found.get(i) == lang for i, _, lang in rows) >= 0.99 * len(rows)


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var x = "</p>";</script></head><body>{before}
<div class="site-menu"><ul><li>Home<li>More</ul></div>{open}<h1>A &amp; B</h1><p><b>First   text
goes on.<br><p>Second<div class="ad">Buy</div><p>Third.</p>{close}<section id="comments"><p>Nice!</p></section>
<form>Name <input></form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("tags", [("<article>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>")])
def test_main_text_leaves_out_page_furniture(tags):
    page = PAGE.format(before="<header>Site</header><nav>Go</nav>", open=tags[0], close=tags[1])
    assert html_extraction.main_text(page) == "A & B\nFirst text goes on.\nSecond\nThird."


def test_tables_and_sections_do_not_end_the_text():
    page = """<div class="menu"><ul><li>Home<li>More</ul></div><div><div><p>Before the table.</p><div><table><tbody><tr><td>
        One</td></tr></tbody></table></div><p>After it.</p><section><div><div><p>Deep.</p></div></div></section></div>
        <section><div><p>The end.</p></div></section></div><footer>Us</footer>"""
    assert html_extraction.main_text(page) == "Before the table.\nOne\nAfter it.\nDeep.\nThe end."


def test_articles_are_evidence_for_the_main_text():
    first, second = "The first part of the text. " * 9, "The second part goes on. " * 8
    advert = "<div class='ad'><ul><li>Buy<li>this<li>now<li>or<li>never</ul></div>"
    parts = f"<p>Home</p>{advert}<article><p>{first}{advert}<p>Aside.</article>{advert}<article><p>{second}</article><p>Us</p>"
    assert html_extraction.main_text(parts) == f"{first.strip()}\nAside.\n{second.strip()}"
    teasers = f"<article><h3>Read this</h3></article><div><p>{first}</p>{advert}<p>{second}</div><article>And that</article>"
    assert html_extraction.main_text(teasers) == f"{first.strip()}\n{second.strip()}"


BODY = "This paragraph tells readers what happened, and it is long enough to count as text. " * 3


@pytest.mark.parametrize("page", [
    "<div class='page has-sidebar'>{}</div>", "<article class='no-sidebar has-comments'>{}</article>",
    "<form action='/page' id='aspnet'><div>{}</div></form>", "<body><div id='search-results'>{}</div></body>",
    "<html><body>{}</body></html>"])
def test_wrappers_named_after_furniture_keep_their_text(page):
    advert = "<div class='ad-banner'><ul><li>Buy<li>this<li>now<li>or<li>never</ul></div>"
    inside = f"<h1>A title</h1>{advert}<p>{BODY}</p><p class='related-work'>Others did it too.</p><table class='share-price-table'><tr>" \
             f"<td>12 euros</td></tr></table><p>{BODY}</p>{advert}<p>The end.</p>"
    menu = "<div class='site-menu'><ul><li>Home<li>More</ul></div><form class='search-box'>Search <input></form>"
    around = page.format(menu + inside + "<div id='comments'><p>I liked that a lot.</p></div>")
    assert html_extraction.main_text(around).split("\n") == [
        "A title", BODY.strip(), "Others did it too.", "12 euros", BODY.strip(), "The end."]


def test_pages_with_odd_rows(spark):
    pages = spark.createDataFrame([(None, None, "<p>Text.</p>", "clash"), (1, "u", "<p>Text.</p>", "clash"), (1, "u", "<p>Text.</p>", "clash")],
                                  "page_id long, url string, html string, text string")
    assert [r["text"] for r in html_extraction.extract_main_text(pages).collect()] == ["Text."] * 3
    assert html_extraction.extract_main_text(pages.where("false")).count() == 0


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<nav>Menu"), (4, "u", "plain < text"), (5, "u", "<p>a</p")],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(pages).collect()}
    assert found == {1: "", 2: "", 3: "", 4: "plain < text", 5: "a"}


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    for frame in (near_dedup.near_duplicates(docs), line_dedup.drop_repeated_lines(docs), mixing.mix_sources(docs),
                  lm_scoring.score_texts(docs, F.lit(True)), personal_data.find_personal_data(docs),
                  fingerprints.fingerprint_edits(docs), decontamination.find_benchmark_items(docs, items),
                  language_id.identify_languages(docs, language_id.learn_languages(docs, F.lit(True))),
                  token_files.token_digests(docs, tokenizer)):
        assert frame.count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    text = "a line of more than twenty characters\nanother"
    docs = spark.createDataFrame([(None, text, None), (None, text, "s"), (3, text, "s"), (3, text, "s"), (4, None, None)],
                                 "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    for frame in (near_dedup.near_duplicates(docs), line_dedup.drop_repeated_lines(docs), mixing.mix_sources(docs),
                  lm_scoring.score_texts(docs, F.lit(True)), fingerprints.fingerprint_edits(docs),
                  language_id.identify_languages(docs, language_id.learn_languages(docs, F.lit(True))),
                  token_files.token_digests(docs, tokenizer)):
        assert frame.count() == 5
    assert mixing.curriculum(docs).columns == docs.columns


def test_sequence_takes_what_the_mix_says(docs):
    twice = docs.union(docs)  # every row repeats
    planned = Counter()
    for r in mixing.mix_sources(twice).collect():
        planned[r["doc_id"]] += len(r["positions"])
    assert Counter(r["doc_id"] for r in mixing.curriculum(twice).collect()) == +planned


def test_token_files_keep_the_order_of_training(spark, docs):
    mixed = session.cut_lineage(mixing.curriculum(docs).repartitionByRange(5, F.col("doc_id") % 7).sortWithinPartitions("text"))
    written = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
    assert [r["doc_id"] for r in written] == [r["doc_id"] for r in mixed.orderBy(
        "_metadata.file_name", "_metadata.row_index").collect()]
    assert [r["doc_id"] for r in written] != sorted(r["doc_id"] for r in written)


def test_encoders_are_freed_before_reading():
    token_files._encoders["tokenizer.json", False] = object()
    token_files.forget_encoders()
    assert not token_files._encoders
