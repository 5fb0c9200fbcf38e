"""Find personal data by expanding anchors.

One Aho-Corasick pass over a text finds the few places where personal data can be: at-signs, plus signs,
digits, schemes of addresses, and words that announce an identifier. A small parser for each kind then expands the anchor
to the left and right and checks the result (octet range, check digits, number of digits). Text without
anchors is never looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import tables

#: Kinds in the order of reports. The first four follow fixed patterns; the others need their cue.
KINDS = ("email", "ip", "card", "phone", "login", "iban", "ssn")
SCHEMES = ("://",)
IBAN_CUES = ("IBAN", "iban", "Iban")
SSN_CUES = ("SSN", "ssn", "Social Security", "social security")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_IBAN = re.compile(r"[^A-Za-z0-9]{1,12}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_SSN = re.compile(r"[^0-9\n]{1,20}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])")
_DIGITS = frozenset("0123456789")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for cue, kind in [("@", "@"), ("+", "+"), *((d, "0") for d in "0123456789"), *((s, "login") for s in SCHEMES),
                      *((c, "iban") for c in IBAN_CUES), *((c, "ssn") for c in SSN_CUES)]:
        found.add_word(cue, kind)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _iban_valid(text: str) -> bool:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[list[tuple[int, int]]]:
    """Start and end of what is found, one list per kind; spans of a kind don't overlap."""
    found: list[list[tuple[int, int]]] = [[] for _ in KINDS]
    email, ip, card, phone, login, iban, ssn = found
    email_end = ip_end = card_end = phone_end = 0
    for last, kind in anchors.iter(text):
        if kind == "0":
            if last >= ip_end:
                if m := _IP.match(text, last):
                    ip_end = m.end()
                    if all(len(x) < 4 and int(x or 0) <= 255 for x in (p.lstrip("0") for p in m[0].split("."))):
                        ip.append(m.span())
                else:
                    ip_end = last + 1
                    while text[ip_end:ip_end + 1] in _DIGITS:  # a later start in these digits fails too
                        ip_end += 1
            if last >= card_end:
                m = _CARD.match(text, last)
                card_end = m.end() if m else last + 1
                if m and 16 <= card_end - last:
                    digits = _NOT_DIGIT.sub("", m[0])
                    if 16 <= len(digits) <= 19 and luhn(digits):
                        card.append(m.span())
        elif kind == "@":
            start = last
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                email_end = m.end()
                email.append((start, email_end))
        elif kind == "+":
            if last >= phone_end and (m := _PHONE.match(text, last)):
                phone_end = m.end()
                if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                    phone.append(m.span())
        elif kind == "login":
            if m := _LOGIN.match(text, last + 1):
                start = last - 2
                while start > 0 and text[start - 1] in _SCHEME:
                    start -= 1
                login.append((start, m.end()))
        elif kind == "iban":
            if (m := _IBAN.match(text, last + 1)) and (end := _iban_end(text, m)):
                iban.append((m.start(1), end))
        elif m := _SSN.match(text, last + 1):
            ssn.append(m.span(1))
    return [sorted(set(spans)) for spans in found]


def _iban_end(text: str, m: re.Match) -> int:
    """The longest end at which the check digits are right, as words may follow the number; 0 if none."""
    for end in range(m.end(1), m.start(1) + 14, -1):
        if text[end - 1] != " " and _iban_valid(text[m.start(1):end].replace(" ", "")):
            return end
    return 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text: doc_id, a count per kind, base_spans and spans.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by kind and start, joined by commas; ``base_spans``
    has only e-mail and IP addresses, card and phone numbers. A null or empty text has none. One row is
    returned per input row; other columns of ``docs`` are ignored.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        for batch in batches:
            found = [find_spans(text or "", anchors) for text in batch.column(1).to_pylist()]
            named = [[[f"{kind}:{a}:{b}" for a, b in spans] for kind, spans in zip(KINDS, row, strict=True)]
                     for row in found]
            joined = [[",".join(x for spans in row[:n] for x in spans) for row in named] for n in (4, len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([len(row[k]) for row in found], pa.int64()) for k in range(len(KINDS))),
                 *(pa.array(x, pa.string()) for x in joined)], ["doc_id", *counts, "base_spans", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        find, f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_spans string, spans string")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents, with a hash of the spans of the four fixed patterns."""
    return find_personal_data(tables.read_documents(spark, data_dir)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans",
        "n_login", "n_iban", "n_ssn")
