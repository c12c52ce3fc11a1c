"""From raw documents to a training corpus, one stage after the other.

Each stage takes the documents that the one before it kept, as (spark, docs,
folder), and returns those that it keeps.  ``folder`` holds the tables that a
stage needs besides, such as ``benchmark``.  All but the last stage return the
columns of ``documents``; the last adds how often to use each document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm import benchmark_leaks, language, mixing, near_copies, repeated_lines
from surveylens.llm.text import read
from surveylens.session import shared_dir, stored

#: Below this score a text has next to nothing in common with any known language.
LEAST_SCORE = 0.05
#: Benchmark items of fewer words turn up in clean documents by chance.
LEAST_LEAK_WORDS = 5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters or in no known language."""
    found = language.identify(docs.select("text", F.struct("*").alias("doc")), language.learn_profiles(docs))
    return found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete lines that an earlier document has; drop documents of which nothing is left."""
    left = repeated_lines.drop_repeated_lines(docs)
    is_empty = (F.col("n_lines_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.filter(~F.coalesce(is_empty, F.lit(False))).withColumn("n_chars", n_chars).select(*docs.columns)


def row_key(docs: DataFrame) -> Column:
    """Names a document by its id and text, also if the id is null."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of rows that are equal."""
    groups = stored(near_copies.link_near_copies(docs).select("row_key", "stays"))
    others = groups.filter("not stays").select("row_key").distinct()
    repeated = groups.filter("stays").groupBy("row_key").count().filter("count > 1").select("row_key")
    either = others.union(repeated)
    once = docs.join(either, row_key(docs) == either["row_key"], "left_anti")
    first = docs.join(repeated, row_key(docs) == repeated["row_key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(first)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item of five words or more."""
    leaks = benchmark_leaks.find_leaks(docs.select(row_key(docs).alias("doc_id"), "text"), read(spark, folder, "benchmark"))
    leaking = leaks.filter(F.col("n_words") >= LEAST_LEAK_WORDS).select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(leaking, row_key(docs) == leaking["leaking"], "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights; ``copies`` says how often to use a document."""
    mixed = mixing.mix(docs.select("doc_id", "text", "source", F.struct("*").alias("doc")))
    return mixed.filter("copies > 0").select("doc.*", "copies")


STAGES = [
    ("language", known_language),
    ("repeated_lines", without_repeated_lines),
    ("near_copies", one_of_near_copies),
    ("benchmark", without_benchmark),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training corpus from the documents of ``folder``; each stage's result is written before the next starts."""
    docs, out = read(spark, folder, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
