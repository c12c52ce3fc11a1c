"""Delete runs of lines that an earlier document, or the same one, already has.

The lines of all texts form sequences of line numbers.  A suffix array over
them brings equal runs together.  It is built by prefix doubling: suffixes
are ranked by their first line, then by their first 2, 4, 8, ... lines, each
time by sorting pairs of ranks from the step before.  Suffixes with equal
rank form an interval whose longest common prefix is at least that long.  A
suffix that is alone in its interval repeats nothing and leaves, so each step
handles less, until no run repeats.

Later copies of long runs go.  A short run may repeat by chance, as lines of
program code do, so only those of its lines go that many places have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens.llm.near_copies import packed
from surveylens.llm.text import n_words, read

#: Runs of so many words are deleted wherever they repeat.
LEAST_WORDS = 10
#: In shorter runs, lines of so many words go if they stand in so many places.
COMMON_WORDS, COMMON_PLACES = 3, 10


def ranked(keyed: DataFrame, keys: list[str], in_one: bool = False) -> DataFrame:
    """Give rows with equal keys one rank, in the order of the keys, and leave out keys that occur once.

    Adds ``rank``, ``n`` (rows in the interval) and ``is_first``: whether the row is the earliest of them.
    Rows that lie ``in_one`` partition are sorted there; to deal them by range would only start more tasks.
    """
    where = F.struct("id", "text_key", "line")
    intervals = keyed.groupBy(*keys).agg(F.count("*").alias("n"), F.min(where).alias("first")).filter("n > 1")
    dealt = intervals if in_one else intervals.repartitionByRange(*keys)
    in_order = (dealt.sortWithinPartitions(*keys)
                .select(*keys, "n", "first", F.monotonically_increasing_id().alias("rank")))
    return keyed.join(in_order, keys).select(
        *[c for c in keyed.columns if c not in keys], "rank", "n", where.eqNullSafe(F.col("first")).alias("is_first"))


def repeated_runs(lines: DataFrame, least_words: int = LEAST_WORDS, common_places: int = COMMON_PLACES) -> DataFrame:
    """What to delete of the maximal runs that occurred before: (text_key, start, end), both line numbers included.

    ``lines`` has one row for each line with a word: text_key (names the text), id (orders the texts),
    line (counts such lines), at (its line number), words, and a and b (hashes of the line).
    """
    suffixes = packed(ranked(lines, ["a", "b"]))
    length, found = 1, []
    while not suffixes.isEmpty():
        found.append(suffixes.filter(~F.col("is_first")).select("text_key", "line", "at", "words", "n", F.lit(length).alias("reach")))
        head = suffixes.drop("is_first", "n").withColumnRenamed("rank", "head")
        tail = suffixes.select("text_key", (F.col("line") - length).alias("line"), F.col("rank").alias("tail"))
        longer = packed(head.join(tail, ["text_key", "line"]))
        suffixes = packed(ranked(longer, ["head", "tail"], longer.rdd.getNumPartitions() == 1))
        length *= 2
    if not found:
        return lines.select("text_key", F.col("at").alias("start"), F.col("at").alias("end")).limit(0)
    copies = found[0]
    for more in found[1:]:
        copies = copies.unionByName(more)
    # Each line of a repeated run is itself a later copy, so its row is here; runs that overlap are one.
    copies = copies.groupBy("text_key", "line").agg(
        F.max("reach").alias("reach"), F.any_value("at").alias("at"), F.any_value("words").alias("words"),
        F.max("n").alias("places"))
    in_text = Window.partitionBy("text_key").orderBy("line")
    before = F.max(F.col("line") + F.col("reach")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    starts = copies.withColumn("new", F.coalesce(F.col("line") >= before, F.lit(True)).cast("int"))
    is_common = (F.col("words") >= COMMON_WORDS) & (F.col("places") >= common_places)
    common = F.collect_list(F.when(is_common, F.struct(F.col("at").alias("start"), F.col("at").alias("end"))))
    whole = F.array(F.struct(F.min("at").alias("start"), F.max("at").alias("end")))
    return (starts.withColumn("run", F.sum("new").over(in_text)).groupBy("text_key", "run")
            .agg(F.when(F.sum("words") >= least_words, whole).otherwise(common).alias("parts"))
            .select("text_key", F.inline("parts")))


def _without(lines: Column, runs: Column) -> Column:
    """The lines outside of the sorted runs."""
    after = lambda i: F.coalesce(F.get(runs, i - 1)["end"] + 1, F.lit(0))
    between = F.transform(runs, lambda r, i: F.slice(lines, after(i) + 1, r["start"] - after(i)))
    last = F.slice(lines, after(F.size(runs)) + 1, F.size(lines))
    return F.concat(F.flatten(between), last)


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, common_places: int = COMMON_PLACES) -> DataFrame:
    """Delete from ``text`` the runs of lines, of ``least_words`` words or more, that occurred before.

    Of shorter repeated runs, the lines of three words or more go that stand in ``common_places`` places
    or more, where texts that are equal count once.
    Documents come in the order of ``doc_id``, null first.  The first copy of a run stays, in the same
    document too.  ``n_lines_dropped`` counts deleted lines, blank ones inside a run included.  A text
    that equals an earlier one becomes empty if it has ``least_words`` words.  Rows that agree in id and
    text are one document and lose the same lines.  A null text stays null.
    """
    docs = docs.drop("n_lines_dropped")
    text_key = F.xxhash64("text", F.length("text"))
    split = F.split("text", "\n", -1)
    parts = F.transform(split, lambda x, i: F.struct(
        i.alias("at"), n_words(x).cast("int").alias("words"), F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b")))
    each = docs.select("doc_id", text_key.alias("text_key"), F.posexplode(F.filter(parts, lambda p: p["words"] > 0)).alias("line", "p"))
    # Equal texts count once, as the first of them.
    lines = each.groupBy("text_key", "line").agg(F.min("doc_id").alias("id"), F.any_value("p").alias("p")).select(
        "text_key", "line", "id", "p.*")
    runs = (repeated_runs(lines, least_words, common_places).groupBy("text_key")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_runs")))
    firsts = docs.filter("text is not null").groupBy(text_key.alias("text_key")).agg(
        F.min("doc_id").alias("_first"), F.count("*").alias("_n"))
    known = firsts.join(runs, "text_key", "left").filter("_n > 1 or _runs is not null")
    # The documents travel as one column, so theirs may have any names.
    joined = docs.select(F.struct("*").alias("_doc"), text_key.alias("text_key")).join(known, "text_key", "left")
    text, doc_id = F.col("_doc.text"), F.col("_doc.doc_id")
    split = F.split(text, "\n", -1)
    is_copy = (F.col("_n") > 1) & ~doc_id.eqNullSafe(F.col("_first")) & (n_words(text) >= least_words)
    kept = F.when(is_copy, F.array().cast("array<string>")).when(F.col("_runs").isNotNull(), _without(split, F.col("_runs")))
    out = joined.withColumn("_kept", kept)
    return out.select(
        *[(F.when(F.col("_kept").isNull(), text).otherwise(F.array_join("_kept", "\n")).alias("text")
           if c == "text" else F.col("_doc")[c].alias(c)) for c in docs.columns],
        F.when(F.col("_kept").isNull(), 0).otherwise(F.size(split) - F.size("_kept")).alias("n_lines_dropped"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that an earlier one has."""
    return drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
