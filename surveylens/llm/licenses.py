"""Find license notices in documents by voting on diagonals.

Word sequences of every document are joined with the places where they stand in
the templates.  A place in a document less the place in the template is the
offset at which the template would lie, its diagonal.  A notice gives most of
its votes to one diagonal, or to a few neighbouring ones where words were added
or left out; chance matches scatter.  The stretch that the votes point at is
then compared with the template word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens.llm.benchmark_leaks import best_match
from surveylens.llm.text import read
from surveylens.llm.word_hashes import PLAIN_WORDS, mixed, shingles, slices, word_hashes
from surveylens.session import stored

#: Names of licenses. Documents that say one name the license.
NAMES = [
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
]
#: Further names, and the notices that licenses ask authors to put into their files.
NOTICES = [
    ("bsd", "BSD License"),
    ("mpl", "Mozilla Public License"),
    ("cc0", "CC0 1.0"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nd", "CC BY-ND 4.0"),
    ("cc-by-nc-sa", "CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "CC BY-NC-ND 4.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]
SHORT = 8  # templates with fewer words must stand in the text as they are
LEAST_SIMILARITY = 0.8
MOST_TEMPLATE_WORDS = 2_000_000
SENT_WHOLE = 1_000_000  # so many candidate places at most are sent to every executor
STEP_ROWS = 1 << 20
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def gram_size(n_words: int) -> int:
    return 5 if n_words >= SHORT else min(n_words, 2)


def grams(words: np.ndarray, size: int) -> np.ndarray:
    return mixed(shingles(words, size) + np.uint64(size)).view(np.int64)


def _word_grams(sizes: Sequence[int]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = batch.column("row_key").to_numpy()
            words, begins = word_hashes(batch.column("text"), PLAIN_WORDS)
            owner = np.repeat(np.arange(len(keys)), np.diff(begins))
            for size in sizes:
                for a in range(0, len(words), STEP_ROWS):
                    found = grams(words[a:a + STEP_ROWS + size - 1], size)
                    at = np.arange(a, a + len(found))
                    inside = at + size <= begins[owner[at] + 1]
                    at, found = at[inside], found[inside]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[owner[at]]), pa.array(found), pa.array(at - begins[owner[at]])], ["row_key", "gram", "place"])

    return find


def _compared(templates: Sequence[np.ndarray]):
    """Compare the places voted for with the templates: the stretches that are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, begins = word_hashes(batch.column("text"), PLAIN_WORDS)
            found = []
            for key, places, a, b in zip(batch.column("row_key").to_pylist(), batch.column("places").to_pylist(), begins, begins[1:], strict=False):
                own = words[a:b]
                for place in places:
                    template, start = templates[place["template"]], place["diagonal"]
                    n, spare = len(template), _most_edits(len(template))
                    if start >= 0 and np.array_equal(own[start:start + n], template):
                        found.append((key, place["template"], start, n, 1.0))
                    elif spare:
                        begin = max(0, start - spare)
                        edits, first, past = best_match(template, own[begin:max(0, start + n + spare)])
                        if edits <= spare:
                            found.append((key, place["template"], begin + first, past - first, 1 - edits / n))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64()), strict=True)],
                ["row_key", "template", "first_word", "n_words", "similarity"])

    return compare


def _most_edits(n_words: int) -> int:
    return int(n_words * (1 - LEAST_SIMILARITY) + 1e-9) if n_words >= SHORT else 0


def find_notices(docs: DataFrame, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """Where the templates (label, text) stand in ``docs`` (row_key, text).

    Returns row_key, template (its number), label, first_word, n_words and similarity: 1 less the
    edits for each word of the template.  Templates under 8 words must stand in the text as they are;
    longer ones are found from a similarity of 0.8, if 5 words in a row are unchanged.  Words are runs of letters
    and digits, with A to Z as a to z.  Null and empty texts hold nothing.  Rows with the same key must
    have the same text and give one result.
    """
    spark = docs.sparkSession
    words, begins = word_hashes(pa.array([text for _, text in templates], pa.string()), PLAIN_WORDS)
    if len(words) > MOST_TEMPLATE_WORDS:
        raise ValueError(f"the templates have {len(words)} words; {MOST_TEMPLATE_WORDS} at most go to every task")
    parts = [words[a:b] for a, b in zip(begins, begins[1:], strict=False)]
    sizes = sorted({gram_size(len(p)) for p in parts if len(p)})
    listed = [(int(gram), i, place, len(grams(p, gram_size(len(p)))) if len(p) < SHORT else 1, max(_most_edits(len(p)), 0.5) * 1.0)
              for i, p in enumerate(parts) if len(p) for place, gram in enumerate(grams(p, gram_size(len(p))))]
    places = spark.createDataFrame(listed, "gram long, template int, template_place long, least_votes int, spare double")
    texts = docs.select("row_key", "text").filter("text is not null")
    hits = (texts.mapInArrow(_word_grams(sizes), "row_key long, gram long, place long").join(F.broadcast(places), "gram")
            .withColumn("diagonal", F.col("place") - F.col("template_place")))
    votes = (hits.groupBy("row_key", "template", "diagonal", "least_votes", "spare").agg(F.count(F.lit(1)).alias("votes"))
             .filter("votes >= least_votes"))
    # Neighbouring diagonals are one notice with words added or left out; the one with most votes places it.
    near = Window.partitionBy("row_key", "template").orderBy(F.col("diagonal") / F.col("spare")).rangeBetween(-1, 1)
    vote = F.struct("votes", -F.col("diagonal"))
    leaders = stored(votes.withColumn("leads", vote == F.max(vote).over(near)).filter("leads").select("row_key", "template", "diagonal"))
    by_text = leaders.groupBy("row_key").agg(F.collect_list(F.struct("template", "diagonal")).alias("places"))
    if leaders.count() <= SENT_WHOLE:
        by_text = F.broadcast(by_text)
    labels = spark.createDataFrame([(i, label) for i, (label, _) in enumerate(templates)], "template int, label string")
    return (texts.join(by_text, "row_key").mapInArrow(
        _compared(parts), "row_key long, template int, first_word long, n_words long, similarity double")
        .distinct().join(F.broadcast(labels), "template"))


def license_labels(docs: DataFrame, names: Sequence[tuple[str, str]] = tuple(NAMES),
                   notices: Sequence[tuple[str, str]] = tuple(NOTICES)) -> DataFrame:
    """The licenses that each document (doc_id, text) names, and those whose notices it holds.

    Adds to doc_id: n_words; n_base, first_word and last_word, the number of places with one of
    ``names`` and the first and last of them; base_labels, the labels of these; labels, with those of
    the notices; score, the similarity of the closest, 0 if there is none.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    is_name = F.col("template") < len(names)

    def joined(label: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    found = find_notices(keyed, [*names, *notices]).groupBy("row_key").agg(
        F.count(F.when(is_name, 1)).alias("n_base"), F.min(F.when(is_name, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_name, F.col("first_word"))).alias("last_word"), joined(F.when(is_name, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("similarity").alias("score"))
    counted = keyed.select("doc_id", "row_key", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(found, "row_key", "left").drop("row_key").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses of all documents."""
    return license_labels(read(spark, folder, "documents"))
