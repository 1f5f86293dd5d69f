"""Vector codes against a plain search of all entries."""

from __future__ import annotations

import math
import random

import numpy as np

from revmarts.llm.expressions import with_group_total
from revmarts.llm.vectors import encode_vectors, learn_codebooks, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector string"


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    whole = {i: [math.floor(4096 * x) for x in np.array(v, np.float32).tolist()] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[k * width : (k + 1) * width] for k in range(parts)] for i, v in whole.items()}
    books = [[cut[i][k] for i in list(cut)[:entries]] for k in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for k in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v[k], books[k])[1], []).append(v[k])
            books[k] = [[sum(c) // len(groups[j]) for c in zip(*groups[j], strict=True)] if j in groups else e for j, e in enumerate(books[k])]
    found = {i: [nearest(v[k], books[k]) for k in range(parts)] for i, v in cut.items()}
    return books, {i: (bytes(j for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_match_a_plain_search(spark):
    rng = random.Random(3)
    vectors = {i: [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 0.2)]) for _ in range(16)] for i in range(300)}
    vectors |= {1000 + i: vectors[5] for i in range(100)}
    odd = [(400, None), (401, []), (402, [None] * 16), (403, [float("nan")] * 16), (404, [float("inf")] + [0.0] * 15), (405, [1.0] * 8), (-5, [None] + [0.0] * 15)]
    rows = [(i, v, i % 3 or None, "x", "y") for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books, width = learn_codebooks(table, parts=4, entries=8, rounds=3)
    expected_books, expected = plain_codes(vectors, 4, 8, 3)
    assert books.tolist() == expected_books
    coded = encode_vectors(table, books, width, keep=("label",))
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == expected
    totals = {}
    for i, (_, error) in expected.items():
        totals[i % 3] = totals.get(i % 3, 0) + error
    summed = with_group_total(coded, "label", "error", "total").collect()
    assert {r["vec_id"]: r["total"] for r in summed} == {i: totals[i % 3] for i in expected}


def test_totals_of_rare_and_common_groups(spark):
    rows = [(i, None if i < 900 else i, 2) for i in range(3000)]
    got = with_group_total(spark.createDataFrame(rows, "id long, k long, v long"), "k", "v", "total").collect()
    assert {r["id"]: r["total"] for r in got} == {i: 1800 if i < 900 else 2 for i in range(3000)}


def test_ties_and_far_entries():
    entries = np.array([[5, -5], [0, 0], [0, 0], [-5, 5], [1 << 24, 1 << 24]])
    points = np.array([[0, 0], [5, -5], [-3, 2], [-(1 << 24), -(1 << 24)]])
    code, distance = nearest_entries(points, entries)
    every = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert code.tolist() == every.argmin(axis=1).tolist()
    assert distance.tolist() == every.min(axis=1).tolist()


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1, "", "")], SCHEMA)
    books, width = learn_codebooks(table)
    assert encode_vectors(table, books, width).count() == 0
