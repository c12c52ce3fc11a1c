"""Each stage of the corpus pipeline on made-up documents with odd rows and columns of any name."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

SYLLABLES = {"x": ["ka", "lo", "mi", "tu", "ra", "ve"], "y": ["esh", "urt", "ing", "old", "amp", "isk"]}
ODD_NAMES = ["number", "size", "row_key", "text_key", "lang_pred", "doc", "leaking", "n_words", "copies_"]


def sentence(rnd, lang, n):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rnd = random.Random(21)
    items = [(i, sentence(rnd, "x", 20)) for i in range(3)] + [(3, "kalo"), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    out = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    for name in ODD_NAMES:
        out = out.withColumn(name, F.lit(name))
    return out


def run(spark, stage, rows, folder):
    docs = table(spark, rows)
    out = getattr(pipeline, stage)(spark, docs, folder)
    assert out.columns[:len(docs.columns)] == docs.columns
    kept = out.collect()
    assert all(r[name] == name for r in kept for name in ODD_NAMES)
    assert getattr(pipeline, stage)(spark, docs.limit(0), folder).count() == 0
    return kept


def test_unknown_languages_go(spark, folder):
    rnd = random.Random(22)
    rows = [(i, sentence(rnd, "xy"[i % 2], 30), "xy"[i % 2], "s") for i in range(20)]
    odd = [(20, None, None, None), (21, "", "x", "s"), (22, "12 34 !", "x", "s"), (None, sentence(rnd, "x", 30), None, "s")]
    kept = run(spark, "known_language", rows + odd, folder)
    assert {r["doc_id"] for r in kept} == {*range(20), None}


def test_later_copies_of_lines_go(spark, folder):
    rnd = random.Random(23)
    line, own = sentence(rnd, "x", 12), sentence(rnd, "x", 5)
    kept = run(spark, "without_repeated_lines", [(1, line, "x", "s"), (2, f"{line}\n{own}", "x", "s"), (3, f"{line}\n", "x", "s"),
                                                 (4, None, "x", "s")], folder)
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in kept} == {1: (line, len(line)), 2: (own, len(own)), 4: (None, None)}


def test_one_of_each_group_stays(spark, folder):
    rnd = random.Random(24)
    words = sentence(rnd, "x", 100).split()
    near, other = " ".join([*words[:-1], "new"]), sentence(rnd, "y", 40)
    rows = [(1, " ".join(words)), (2, near), (2, near), (3, other), (3, other), (None, other), (4, None), (5, ""), (6, "a")]
    kept = run(spark, "one_of_near_copies", [(i, t, "x", "s") for i, t in rows], folder)
    assert sorted(r["doc_id"] for r in kept) == [1, 3, 4, 5, 6]


def test_documents_with_benchmark_items_go(spark, folder):
    rnd = random.Random(25)
    items = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").collect()]
    around = [sentence(rnd, "y", 30) for _ in range(2)]
    rows = [(1, f"{around[0]} {items[0]} {around[1]}"), (None, f"{around[0]} {items[1]}"), (None, around[1]), (2, f"kalo {around[0]}"),
            (3, None)]
    kept = run(spark, "without_benchmark", [(i, t, "x", "s") for i, t in rows], folder)
    assert {(r["doc_id"], r["text"]) for r in kept} == {(None, around[1]), rows[3], (3, None)}


def test_mix_says_how_often_to_take_a_document(spark, folder):
    rows = [(i, "one two three", "x", "ab"[i % 2]) for i in range(40)] + [(40, None, "x", None)]
    assert {r["copies"] for r in run(spark, "mixed_sources", rows, folder)} <= {1, 2}
