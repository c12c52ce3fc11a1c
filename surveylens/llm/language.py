"""Tell a text's language by the rank order of its most frequent letter n-grams.

A language's profile lists its most frequent n-grams of one to three letters,
most frequent first.  A text gets a profile of its own, and the language
whose profile has the text's n-grams least out of place is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens.llm.text import read

PROFILE_SIZE = 300
UNKNOWN = "und"
Profiles = dict[str, list[int]]
_EDGE = 1  # stands for anything between words
_STEP = 1 << 20  # characters looked at together


_is_letter: np.ndarray | None = None  # by code point, made once in each task


def _letters() -> np.ndarray:
    global _is_letter
    if _is_letter is None:
        _is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _is_letter


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, as whole numbers that hold up to three characters, and their counts."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points[~_letters()[points]] = _EDGE
    parts = []
    for start in range(0, len(points), _STEP):
        a = points[start:start + _STEP + 2]
        one, two = a[:_STEP], (a[:-1] << 21 | a[1:])[:_STEP]
        three = ((a[:-2] << 42) | (a[1:-1] << 21) | a[2:])[:_STEP]
        is_letter = a > _EDGE
        grams = np.concatenate([one[is_letter[:_STEP]], two[(is_letter[:-1] | is_letter[1:])[:_STEP]],
                                three[is_letter[1:-1][:_STEP]]])
        parts.append(np.unique(grams, return_counts=True))
    if len(parts) == 1:
        return parts[0]
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams first; equal counts in the order of the n-grams."""
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from every row of (text, lang); rows with a null in either don't count.

    Counts are summed in Spark.  Only ``size`` n-grams per language reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for lang, texts in rows.groupby("lang")["text"]:
                grams, counts = zip(*map(count_ngrams, texts), strict=True)
                all_grams, place = np.unique(np.concatenate(grams), return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(all_grams), pa.string()), "gram": all_grams,
                    "n": np.bincount(place, np.concatenate(counts)).astype(np.int64)})

    known = docs.select("text", "lang").filter("text is not null and lang is not null")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    out: Profiles = {}
    for row in counts.withColumn("place", place).filter(F.col("place") <= size).orderBy("lang", "place").collect():
        out.setdefault(row["lang"], []).append(row["gram"])
    return out


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, from 0 (nothing in place) to 1, to rows with a ``text``.

    A text that is null or has no letter is ``und`` with score 0, as is every text when there is
    no profile.  Equal distances go to the first language by name.  Existing columns of these
    names are replaced.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in names] or [np.zeros(0, np.int64)]))
    absent = max([PROFILE_SIZE, *map(len, profiles.values())])
    ranks = np.full((len(names), len(known) + 1), -1)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def one(text: str | None) -> tuple[str, float]:
        own = ranked(*count_ngrams(text), absent) if text and names else ()
        if not len(own):
            return UNKNOWN, 0.0
        place = np.searchsorted(known, own)
        place[known[np.minimum(place, len(known) - 1)] != own] = len(known)
        theirs = ranks[:, place]
        moved = np.where(theirs < 0, absent, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
        best = int(moved.argmin())
        return names[best], float(1 - moved[best] / (absent * len(own)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.drop("lang_pred", "score").withColumn("_found", predict("text"))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")


def held_out(docs: DataFrame) -> DataFrame:
    """Mark a fifth of the documents, by a checksum of their id, as unseen by learning."""
    return docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = held_out(read(spark, folder, "documents").select("doc_id", "text", "lang"))
    profiles = learn_profiles(docs.filter(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
