"""The corpus pipeline on small made-up documents, stage by stage and as a whole."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import made_up_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_text string, keep int, words string"


def _prose(rng: random.Random, words: int) -> str:
    """Text that breaks no quality rule: made-up words with frequent English ones between them, in lines."""
    parts = made_up_words(rng, words).split()
    return "\n".join(" ".join(f"{w} {rng.choice(['the', 'and', 'of', 'to'])}" for w in parts[k : k + 12]) + "." for k in range(0, len(parts), 12))


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(8)
    path = tempfile.mkdtemp(prefix="corpus-")
    item = " ".join(made_up_words(rng, 30).split())
    spark.createDataFrame([(1, item), (2, "Yes"), (3, None), (4, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    line = "This very line stands in MANY of the documents."
    texts = {i: _prose(rng, 90) for i in range(20)}
    texts |= {i: f"{texts[i]}\n{line}" for i in range(5)} | {10: texts[11], 12: f"{texts[12]}\n{item}", 13: f"{texts[13]} yes", 30: "too short", 31: None, 32: ""}
    rows = [*texts.items(), (None, _prose(rng, 90)), (None, _prose(rng, 90)), (40, _prose(rng, 90)), (40, _prose(rng, 90))]
    spark.createDataFrame([(i, t, "en", None, len(t or ""), "x", 1, "y") for i, t in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def _ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_each_stage_decides_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = pipeline.keep_good_texts(spark, docs, folder)
    everything = [*range(20), 40, 40, None, None]
    assert _ids(good) == everything
    cut = pipeline.drop_repeated_lines(spark, good, folder)
    assert _ids(cut) == everything
    assert sum("MANY" in r["text"] for r in cut.collect()) == 1
    assert all(r["n_chars"] == len(r["text"]) for r in cut.collect())
    single = pipeline.drop_near_copies(spark, good, folder)
    assert _ids(single) == [i for i in everything if i != 11]
    clean = pipeline.drop_benchmark_leaks(spark, good, folder)
    assert _ids(clean) == [i for i in everything if i != 12]
    assert good.columns == cut.columns == single.columns == clean.columns == docs.columns
    alone = spark.createDataFrame([(1, " YES\n"), (2, "yes it is"), (3, None), (4, "")], "doc_id long, text string")
    assert _ids(pipeline.drop_benchmark_leaks(spark, alone, folder)) == [2, 3, 4]


def test_run_packs_what_is_left(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    kept = {(r["doc_id"], r["doc_tokens"]) for r in pieces}
    assert sorted({i for i, _ in kept if i is not None}) == [i for i in range(20) if i not in (11, 12)] + [40]
    assert sum(r["length"] for r in pieces) == sum(n for _, n in kept)


def test_empty_corpus(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
