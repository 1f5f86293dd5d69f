"""Repeated strings, lines and similar documents against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from revmarts.llm import lines, similarity, substrings
from revmarts.llm.suffix_array import suffix_array
from revmarts.llm.text_arrays import PrefixHash, mixed
from revmarts.operators.graph import connected_components

BLANKS = " \t\n\x0b\x0c\r"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(3)
    for _ in range(3_000):
        text = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(16))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("most_in_task", [substrings.MOST_IN_TASK, 1])
def test_repeated_strings(docs, corpus, monkeypatch, most_in_task):
    monkeypatch.setattr(substrings, "MOST_IN_TASK", most_in_task)
    texts = {i: (t or "").encode() for i, t in corpus}
    seen = Counter(b[p : p + 200] for b in texts.values() for p in range(len(b) - 199))
    rows = {r["doc_id"]: r for r in substrings.remove_repeats(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, data in texts.items():
        gone = bytearray(len(data))
        for p in range(len(data) - 199):
            if seen[data[p : p + 200]] > 1:
                gone[p : p + 200] = b"\x01" * 200
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall(b"\x01+", bytes(gone)))
        assert (bytes(rows[i]["kept"]), rows[i]["n_removed"], rows[i]["n_spans"]) == (kept, sum(gone), spans), i


def test_a_common_anchor_alone_repeats_nothing():
    rng = random.Random(8)
    common = rng.randbytes(32)
    texts = [rng.randbytes(180) + common + rng.randbytes(180) for _ in range(2)]
    anchors = np.repeat(mixed(PrefixHash(np.frombuffer(common, np.uint8)).windows(32)), 2)
    stretch, window = substrings.equal_windows(anchors, np.full(2, len(texts[0]) - 199), texts, 200, 32)
    assert len(stretch) == len(window) == 0
    assert substrings._runs(stretch, window, 200).num_rows == 0


def test_long_texts_are_cut_into_overlapping_parts(monkeypatch):
    monkeypatch.setattr(substrings, "PART_BYTES", 50)
    texts = ["short", None, "".join(chr(97 + i * i % 26) for i in range(333)), "", "x" * 61]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(5)), "text": pa.array(texts, pa.string())})
    windows = []
    for first, end, skipped, data, offsets in substrings._parts(batch, 12):
        for row, a, b in zip(range(first, end), offsets[:-1], offsets[1:], strict=True):
            windows += [(row, skipped + i - a, bytes(data[i : i + 12])) for i in range(a, b - 11)]
    assert windows == [(row, i, t[i : i + 12].encode()) for row, t in enumerate(texts) if t for i in range(len(t) - 11)]


def test_repeated_lines(docs, corpus):
    def key(line: str) -> str:
        return line.strip(BLANKS).translate(ASCII_LOWER)

    holders = defaultdict(set)
    for i, t in corpus:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    rows = {r["doc_id"]: r for r in lines.dedupe_lines(docs).collect()}
    dropped = 0
    for i, t in corpus:
        all_lines = (t or "").split("\n")
        kept = [x for x in all_lines if not (len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and i != max(holders[key(x)]))]
        dropped += len(all_lines) - len(kept)
        text = "\n".join(kept)
        assert (rows[i]["text"], rows[i]["n_lines"], rows[i]["n_dropped"]) == (text, len(all_lines), len(all_lines) - len(kept))
        assert rows[i]["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert dropped > 10


def test_a_line_longer_than_the_held_rows(spark):
    """One line in most documents, more rows than a task holds back at once."""
    docs = spark.range(300).selectExpr("id as doc_id", "concat('own line of document ', id, '\\n', 'the same line everywhere') as text")
    keyed = lines.keyed_lines(docs, "doc_id", "text", 20).coalesce(1).sortWithinPartitions("k1", "k2", lines.F.col("doc_id").desc())
    rows = keyed.mapInArrow(lines._repeats(3, most_held=50), "k1 long, k2 long, doc_id long, line long, open boolean").where("line = 1").collect()
    assert len(rows) >= 299
    assert lines.dropped_lines(docs).count() == 299


def similar_by_brute_force(corpus) -> dict[int, tuple[int, int]]:
    """Set size and least linked id of each document, from all pairs."""
    sets = {}
    for i, t in corpus:
        words = re.findall("[^ \t\n\x0b\x0c\r]+", (t or "").translate(ASCII_LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_documents(docs, corpus):
    expected = similar_by_brute_force(corpus)
    rows = similarity.similar_documents(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected
    assert len({group for _, group in expected.values()}) < len(expected) - 10


def test_copies_of_copies(spark):
    """Each text is an earlier one with a few words changed, so many resemble the first without being similar to it."""
    rng = random.Random(5)
    texts = [[f"word{k}" for k in range(120)]]
    for doc in range(1, 150):
        words = list(rng.choice(texts))
        for k in range(rng.randrange(1, 7)):
            words[rng.randrange(len(words))] = f"new{doc}x{k}"
        texts.append(words)
    corpus = [(i, " ".join(words)) for i, words in enumerate(texts)]
    expected = similar_by_brute_force(corpus)
    rows = similarity.similar_documents(spark.createDataFrame(corpus, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected
    assert 10 < len({group for _, group in expected.values()}) < 140


@pytest.mark.parametrize(("part_differences", "parts"), [(similarity.PART_DIFFERENCES, 1), (2_000, 7)])
def test_near_copies_are_joined_by_few_links(spark, monkeypatch, part_differences, parts):
    """Near copies that all resemble one earlier text without being similar to it, among texts that resemble nothing else."""
    monkeypatch.setattr(similarity, "PART_DIFFERENCES", part_differences)
    rng = random.Random(11)
    shared = [f"word{k}" for k in range(100)]
    texts = [shared[:60] + [f"own{k}" for k in range(40)]]
    for doc in range(1, 121):
        words = shared.copy() if doc % 4 else shared[:60] + [f"own{doc}x{k}" for k in range(40)]
        words[rng.randrange(len(words))] = f"new{doc}"
        texts.append(words)
    corpus = [(i, " ".join(words)) for i, words in enumerate(texts)]
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    compared = similarity._verified(spark.range(1, len(texts)).selectExpr("id as a", "0L as b"), docs).cache()
    expected = similar_by_brute_force(corpus)
    sets = [(i, expected[i][0], i, 0, expected[0][0]) for i in range(1, len(texts))]
    open_sets = spark.createDataFrame(sets, "doc_id long, n long, group long, head_id long, head_n long")
    links = similarity._links_between_groups(open_sets, compared).cache()
    groups = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {i: groups.get(i, i) for i in expected} == {i: group for i, (_, group) in expected.items()}
    assert len(groups) == 90
    assert links.count() < parts * len(texts)


def test_empty_tables(no_docs):
    assert substrings.remove_repeats(no_docs).count() == 0
    assert lines.dedupe_lines(no_docs).count() == 0
    assert similarity.similar_documents(no_docs).count() == 0


def test_rows_without_an_id_are_left_out(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert [r["doc_id"] for r in substrings.remove_repeats(docs).collect()] == [1]
    assert [r["doc_id"] for r in lines.dedupe_lines(docs).collect()] == [1]
    assert [r["doc_id"] for r in similarity.similar_documents(docs).collect()] == [1]
