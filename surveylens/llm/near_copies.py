"""Link documents whose sets of word n-grams overlap, and name the groups that links make.

All n-grams have one global order, frequent ones last.  Two sets that are
similar enough share one of their first few n-grams in that order, so only
documents that do are compared, and only if enough n-grams follow the shared
one in both.  Two edited copies of a text differ in rare n-grams, which come
first, so copies that were edited too much to be similar are never paired.  To
compare, the order is cut into fragments: the overlap of a pair is counted in
each fragment on its own, and summed.

Equal sets are compared once.  In a large group of near copies not every pair
is compared either: all documents with an n-gram are first compared to one of
them, and those found to be in one group need no more comparison with each
other.  Only pairs that may still join two groups are left for the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm.text import read
from surveylens.llm.word_hashes import mixed, shingles, slices, word_hashes
from surveylens.session import stored

TURNS = 2
FRAGMENT_BITS = 3
ONE_PARTITION = 200_000
_MARK_BITS = 24


def text_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct n-grams of a text, sorted; a shorter text is one n-gram as a whole."""
    if len(words) == 0:
        return words
    short = len(words) < size
    return np.unique(shingles(words, len(words)) + np.uint64(1) if short else shingles(words, size))


def slot_marks(keys: DataFrame) -> np.ndarray:
    """Packed marks for the low bits of all numbers in the column ``key``: 2 MB for any number of them."""
    slot = F.col("key").bitwiseAND((1 << _MARK_BITS) - 1) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marks = np.zeros((1 << _MARK_BITS) // 8, np.uint8)
    for row in parts.toLocalIterator():
        at = (row["part"] - 1) * 4096
        marks[at:at + 4096] = np.frombuffer(row["bits"], np.uint8)
    return marks


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys.astype(np.uint64) & np.uint64((1 << _MARK_BITS) - 1)).astype(np.int64)
    return (marks[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def frequent_ngrams(docs: DataFrame, size: int, every: int = 16, least: int = 3) -> np.ndarray:
    """Marks of n-grams found in ``least`` or more texts of a sample.

    They only decide the order: a missed or wrong mark costs time, never a link.
    """
    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, begins = word_hashes(batch.column("text"))
            found = np.concatenate([text_set(words[a:b], size) for a, b in zip(begins, begins[1:], strict=False)])
            yield pa.RecordBatch.from_pydict({"key": found.view(np.int64)})

    sample = docs.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)
    return slot_marks(sample.mapInArrow(ngrams, "key long").groupBy("key").count().filter(F.col("count") >= least))


def document_sets(docs: DataFrame, size: int, percent: int, late: np.ndarray) -> DataFrame:
    """(doc_id, row_key, n, set_key, first) of each row; ``first`` holds the n-grams one of which a match shares."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, begins = word_hashes(batch.column("text"))
            n, keys, first = [], [], []
            for a, b in zip(begins, begins[1:], strict=False):
                own = text_set(words[a:b], size)
                last = _marked(late, own)
                most = len(own) - -(-percent * len(own) // 100) + 1
                n.append(len(own))
                keys.append(int(mixed(np.array([mixed(own).sum(dtype=np.uint64)]))[0].view(np.int64)))
                first.append(np.concatenate([own[~last], own[last]])[:most if len(own) else 0].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(n, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(first, pa.list_(pa.int64()))], ["doc_id", "row_key", "n", "set_key", "first"])

    return docs.mapInArrow(sets, "doc_id long, row_key long, n long, set_key long, first array<long>")


def set_fragments(docs: DataFrame, size: int, wanted: np.ndarray) -> DataFrame:
    """(set_key, fragment, ngrams) for the rows whose ``row_key`` is marked."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(_marked(wanted, batch.column("row_key").to_numpy())))
            words, begins = word_hashes(batch.column("text"))
            rows = []
            for a, b in zip(begins, begins[1:], strict=False):
                own = text_set(words[a:b], size)
                key = int(mixed(np.array([mixed(own).sum(dtype=np.uint64)]))[0].view(np.int64))
                edges = np.searchsorted(own >> np.uint64(64 - FRAGMENT_BITS), np.arange((1 << FRAGMENT_BITS) + 1))
                rows += [(key, f, own[i:j].view(np.int64)) for f, (i, j) in enumerate(zip(edges, edges[1:], strict=False)) if j > i]
            if rows:
                keys, fragments, ngrams = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(fragments, pa.int32()),
                                                  pa.array(ngrams, pa.list_(pa.int64()))], ["set_key", "fragment", "ngrams"])

    return docs.select("row_key", "text").mapInArrow(cut, "set_key long, fragment int, ngrams array<long>")


def packed(df: DataFrame) -> DataFrame:
    """Store a table of a few numbers a row; up to 200,000 rows lie in one partition.

    Joins and groupings of such tables need no exchange, so the many short steps over links stay
    cheap however many partitions the session sets.
    """
    kept = stored(df)
    if kept.count() > ONE_PARTITION:
        return kept
    # Spark plans without an exchange only where it knows that there is one partition, so it is told each time.
    return (stored(kept.coalesce(1)) if kept.rdd.getNumPartitions() > 1 else kept).coalesce(1)


def components(links: DataFrame) -> DataFrame:
    """(key, group) for every key in the links (a, b); a group is named after its smallest key."""
    edges = packed(links.select("a", "b").union(links.select("b", "a")).distinct())
    groups = packed(edges.groupBy(F.col("a").alias("key")).agg(F.least("a", F.min("b")).alias("group")))
    while True:
        near = edges.join(groups, edges["b"] == groups["key"]).groupBy(F.col("a").alias("key")).agg(F.min("group").alias("near"))
        lower = groups.join(near, "key").select("key", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        # Take over the group that the named key itself is in by now.
        of_name = lower.select(F.col("key").alias("group"), F.col("group").alias("further"))
        lower = lower.join(of_name, "group").select("key", "old", F.least("group", "further").alias("group"))
        moved = packed(lower)
        groups = moved.drop("old")
        if moved.filter("group <> old").isEmpty():
            return groups


def joined_groups(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """The groups (key, group) after further links: only groups that a link joins are looked at again."""
    if groups is None:
        return components(links)
    for end in ("a", "b"):
        named = groups.select(F.col("key").alias(end), F.col("group").alias("of_end"))
        links = links.join(named, end, "left").withColumn(end, F.coalesce("of_end", end)).drop("of_end")
    merged = components(links.filter("a <> b")).select(F.col("key").alias("group"), F.col("group").alias("merged"))
    known = groups.join(merged, "group", "left").select("key", F.coalesce("merged", "group").alias("group"))
    new = merged.select(F.col("group").alias("key"), F.col("merged").alias("group")).join(groups, "key", "left_anti")
    return packed(known.union(new))


def similar(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n + m - shared)


def link_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of (doc_id, text).

    Two documents link if the share of their distinct ``size``-word n-grams that both have is
    ``percent`` or more.  ``component_id`` is the smallest doc_id in reach over links.  Documents
    without a word link with nothing; equal rows link with each other; a null doc_id is the group's
    id only if all are null.  ``stays`` marks one document of each group, the first by doc_id, and
    ``row_key`` is the hash of (doc_id, text) that names it.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    rows = stored(document_sets(docs, size, percent, frequent_ngrams(docs, size)))
    sets = stored(rows.filter("n > 0").groupBy("set_key", "n").agg(
        F.any_value("first").alias("first"), F.min("row_key").alias("row_key")))
    listed = sets.select("set_key", "n", F.posexplode("first").alias("place", "ngram"))
    shared = listed.groupBy("ngram").agg(F.count("*").alias("sets")).filter("sets > 1").select("ngram")
    listed = listed.join(shared, "ngram")
    # The text that others were copied from has few n-grams of its own, so it leads its copies.
    common = listed.groupBy("set_key").agg(F.count("*").alias("common"))
    listed = stored(listed.join(common, "set_key").select("ngram", "place", "set_key", "n", (F.col("common") / F.col("n")).alias("common")))
    # If this is the first n-gram that two sets share, they share no more than those from here on.
    can_match = similar(F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")), F.col("x.n"), F.col("y.n"), percent)

    def promising(pairs: DataFrame) -> DataFrame:
        """Pairs that can still be similar, given how many of the first n-grams they share."""
        one, other = (sets.select(F.col("set_key").alias(k), F.col("first").alias(f"of_{k}")) for k in ("a", "b"))
        shared = F.size(F.array_intersect("of_a", "of_b"))
        rest = F.greatest(F.col("n") - F.size("of_a"), F.col("m") - F.size("of_b"))
        return (pairs.join(one, "a").join(other, "b").filter(similar(shared + rest, F.col("n"), F.col("m"), percent))
                .select("a", "b", "n", "m"))

    def overlapping(pairs: DataFrame) -> DataFrame:
        keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
        wanted = slot_marks(sets.join(keys, "set_key").select(F.col("row_key").alias("key")))
        fragments = stored(set_fragments(docs, size, wanted).join(keys, "set_key", "left_semi")
                            .groupBy("set_key", "fragment").agg(F.any_value("ngrams").alias("ngrams")))
        one = fragments.select(F.col("set_key").alias("a"), "fragment", F.col("ngrams").alias("of_a"))
        other = fragments.select(F.col("set_key").alias("b"), "fragment", F.col("ngrams").alias("of_b"))
        parts = pairs.join(one, "a").join(other, ["b", "fragment"]).select(
            "a", "b", "n", "m", F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
        return (parts.groupBy("a", "b", "n", "m").agg(F.sum("shared").alias("shared"))
                .filter(similar(F.col("shared"), F.col("n"), F.col("m"), percent)).select("a", "b"))

    groups = checked = None
    grouped = listed.withColumn("group", F.col("set_key"))
    for turn in range(TURNS + 1):
        # Only n-grams that two groups have can join groups.
        order = F.struct(-F.col("common"), "set_key") if turn == 0 else F.struct(F.xxhash64("set_key", F.lit(turn)))
        lead = F.min_by(F.struct("place", "set_key", "n", "group"), order)
        leads = (grouped.groupBy("ngram").agg(lead.alias("lead"), F.min("group").alias("low"), F.max("group").alias("high"))
                 .filter("low <> high"))
        if turn < TURNS:
            others = leads.select("ngram", "lead.*")
        else:
            others = grouped.join(leads.select("ngram"), "ngram").select("ngram", "place", "set_key", "n", "group")
        differ = (F.col("x.group") != F.col("y.group")) & can_match
        if turn == TURNS:
            differ &= F.col("x.set_key") < F.col("y.set_key")
        pairs = grouped.alias("x").join(others.alias("y"), (F.col("x.ngram") == F.col("y.ngram")) & differ).select(
            F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b"),
            F.when(F.col("x.set_key") < F.col("y.set_key"), F.col("x.n")).otherwise(F.col("y.n")).alias("n"),
            F.when(F.col("x.set_key") < F.col("y.set_key"), F.col("y.n")).otherwise(F.col("x.n")).alias("m")).distinct()
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs = packed(pairs)
        checked = pairs.select("a", "b") if checked is None else checked.union(pairs.select("a", "b"))
        pairs = packed(promising(pairs))
        if pairs.isEmpty():
            continue
        groups = joined_groups(groups, packed(overlapping(pairs)))
        grouped = listed.join(groups, listed["set_key"] == groups["key"], "left").select(
            listed["*"], F.coalesce("group", "set_key").alias("group"))
    if groups is None:
        named = rows.select("doc_id", "row_key", "n", F.col("set_key").alias("group"))
    else:
        named = rows.join(groups, rows["set_key"] == groups["key"], "left").select(
            "doc_id", "row_key", "n", F.coalesce("group", "set_key").alias("group"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    ids = named.filter("n > 0").groupBy("group").agg(first.alias("first"))
    alone = F.col("n") == 0
    return named.join(ids, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (F.col("row_key") == F.col("first.row_key"))).alias("stays"), "row_key")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share 85% of their four-word n-grams."""
    return link_near_copies(read(spark, folder, "documents"), size=4, percent=85)
