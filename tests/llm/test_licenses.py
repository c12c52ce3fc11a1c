"""License notices against a plain search for phrases, and in edited texts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from surveylens.llm import licenses

COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def labelled(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("clash"))
    return [tuple(r) for r in licenses.license_labels(docs).orderBy("doc_id").select(*COLUMNS).collect()]


def plain(text):
    """What a search for the names finds, word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for label, name in licenses.NAMES for i in range(len(words))
          if words[i:i + len(name.split())] == name.lower().split()]
    places = sorted(i for i, _ in at)
    return len(words), len(at), *((places[0], places[-1]) if at else (None, None)), ",".join(sorted({x for _, x in at}))


def test_names_equal_a_plain_search(spark):
    rnd = random.Random(5)
    parts = ["MIT", "license", "License", "Apache", "General", "Public", "é", "\x00", "the"]
    texts = ["".join(rnd.choice(parts) + rnd.choice([" ", "-", "\n", "_", ""]) for _ in range(n)) for n in range(120)]
    texts += [None, "", "mit license " * 3000, "MIT License", "general public license" + " x" * 70_000 + " apache license", "MİT license"]
    assert [r[:5] for r in labelled(spark, texts)] == [plain(t) for t in texts]


def test_edited_notices_are_found(spark):
    label, notice = licenses.NOTICES[9]
    words, rnd = notice.split(), random.Random(2)
    assert label == "mit" and len(words) > 50
    texts = []
    for edits in (0, 4, 8):
        own = list(words)
        for _ in range(edits):
            i = rnd.randrange(len(own))
            own[i:i + 1] = rnd.choice([[], ["other"], [own[i], "more"]])
        texts.append("before it " * edits + " ".join(own) + " and after")
    texts += [" ".join(words[:25]), " ".join(rnd.sample(words, len(words))), "under cc by-nc 4.0, all of it", "under cc by-nc 3.0"]
    got = labelled(spark, texts)
    assert [r[5] for r in got] == ["mit", "mit", "mit", "", "", "cc-by-nc", ""]
    assert got[0][6] == 1 and 0.8 <= got[2][6] < got[1][6] < 1 and [r[4] for r in got] == [""] * 7


def test_every_copy_of_a_notice_has_its_place(spark):
    notice = "one two three four five six seven eight nine ten"
    edited = notice.replace("five", "5 and")
    text = f"{notice} x {notice} {notice} y y {edited}"
    docs = spark.createDataFrame([(1, text), (1, text), (2, None)], "row_key long, text string")
    found = licenses.find_notices(docs, [("own", notice), ("none", ""), ("word", "x")]).orderBy("first_word").collect()
    assert [(r["row_key"], r["label"], r["first_word"], r["n_words"], r["similarity"]) for r in found] == [
        (1, "own", 0, 10, 1.0), (1, "word", 10, 1, 1.0), (1, "own", 11, 10, 1.0), (1, "own", 21, 10, 1.0), (1, "own", 33, 11, 0.8)]


def test_no_rows(spark):
    assert licenses.license_labels(spark.createDataFrame([], "doc_id long, text string")).count() == 0
