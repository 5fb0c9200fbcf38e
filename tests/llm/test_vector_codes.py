"""Vector codes against plain k-means in integers, on vectors that the tests make up."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from outletlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[list, np.ndarray, np.ndarray]:
    whole = np.floor(vectors * 1024).astype(np.int64)
    pad = -whole.shape[1] % parts
    rows = np.pad(whole, ((0, 0), (0, pad))).reshape(len(whole), parts, -1)
    codes, errors, books = [], np.zeros(len(rows), np.int64), []
    for p in range(parts):
        book = rows[:entries, p].copy()
        for left in range(rounds, -1, -1):
            distance = ((rows[:, p, None] - book) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            for e in range(len(book) if left else 0):
                own = rows[nearest == e, p]
                if len(own):
                    book[e] = own.sum(axis=0) // len(own)
        codes.append(nearest.tolist())
        errors += distance.min(axis=1)
        books.append(book)
    return [list(c) for c in zip(*codes, strict=True)], errors, np.array(books)


@pytest.mark.parametrize(("width", "parts", "entries"), [(12, 4, 16), (7, 2, 300), (1, 1, 3)])
def test_codes_match_plain_k_means(spark, width, parts, entries):
    draw = np.random.default_rng(width)
    vectors = draw.normal(0, 0.3, (200, width)).astype(np.float32)
    vectors[100:150] = vectors[0]  # ties between rows and between entries
    vectors[5] = vectors[4]
    odd = [(900, None), (901, [None] * width), (902, [math.nan] * width), (903, [math.inf] * width), (904, []), (905, [0.5] * (width + 1)),
           (906, [1e30] * width)]
    rows = [(i, v.tolist(), i % 3 or None, "clash") for i, v in enumerate(vectors)] + [(i, v, 1, "clash") for i, v in odd]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    coder = vector_codes.VectorCoder(frame, parts, entries, rounds=3)
    codes, errors, books = plain_codes(vectors, parts, entries, 3)
    assert coder.codebooks.tolist() == books.tolist()
    found = {r["vec_id"]: r for r in vector_codes.with_label_error(coder.encode(frame)).collect()}
    by_label = Counter()
    for i, error in enumerate(errors.tolist()):
        by_label[i % 3 or None] += error
    assert {i: (r["code"], r["error"], r["label_error"]) for i, r in found.items()} \
        == {i: (codes[i], error, by_label[i % 3 or None]) for i, error in enumerate(errors.tolist())}
    near = (np.floor(vectors[7] * 1024) - np.array(coder.decode(codes[7])) * 1024) ** 2
    assert near.sum() == errors[7]


def test_transform_keeps_distances_and_sorts_by_sign_changes():
    for size in (1, 2, 8, 64):
        matrix = vector_codes.walsh_transform(np.eye(size, dtype=np.int64)).T
        assert (np.diff(matrix) != 0).sum(axis=1).tolist() == list(range(size))
        assert (matrix @ matrix.T == size * np.eye(size)).all()


def test_repeated_rows_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.25], None, "x")] * 4 + [(None, [0.5, 0.0], 2, "x")], SCHEMA)
    found = vector_codes.with_label_error(vector_codes.VectorCoder(frame).encode(frame)).collect()
    assert len(found) == 5 and {r["error"] for r in found} == {0}
    empty = frame.where("false")
    assert vector_codes.with_label_error(vector_codes.VectorCoder(empty).encode(empty)).count() == 0
