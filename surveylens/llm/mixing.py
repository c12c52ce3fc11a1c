"""Mix sources to target weights by thresholds on a hash, found with histograms.

Every document has a fixed pseudo-random 40-bit number.  A source that must
give half its words gives the documents whose number lies below a threshold.
The threshold comes from the words per source and bucket of numbers: the
bucket in which the running total passes the budget is cut again into finer
buckets, the others are settled.  So a hot source is never sorted and never
meets in one task, and a larger budget always keeps what a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens.llm.text import free_name, n_words, read
from surveylens.session import stored

LEVELS = 4
LEVEL_BITS = 10
SENT_WHOLE = 100_000  # a table of so many sources at most is sent to every executor
ADDED = ("size", "source_size", "target", "copies")


def source_targets(totals: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target size of each source, from rows (source, source_size), one for each source.

    Sources in code-point order, null last, take the ``weights`` in turn and share ``share``
    times the total size by weight.  No target exceeds ``most`` times its source's size; what a
    source cannot take goes to the others by weight.  ``share`` must not exceed ``most``.
    """
    if share > most:
        raise ValueError("share must not exceed most: the sources could not fill the mix")
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    weighed = (totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
               .withColumn("full", most * F.col("source_size"))
               .withColumn("fill", F.col("full") / F.col("weight")))
    # The source that fills up first comes first. With those before it full, `level` words go to
    # each unit of weight; the first source that this does not overfill sets the level for all.
    first = Window.orderBy("fill", F.col("source").asc_nulls_last())
    rest = first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = F.coalesce(F.sum("full").over(first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    levels = (weighed.withColumn("place", F.row_number().over(first))
              .withColumn("level", (share * F.sum("source_size").over(Window.partitionBy()) - before)
                          / F.sum("weight").over(rest)))
    fits = F.when(F.col("level") <= F.col("fill") * (1 + 1e-12), F.col("place"))
    level = F.min_by("level", fits).over(Window.partitionBy())
    return (levels.withColumn("level", level)
            .select("source", "source_size",
                    F.least("full", F.col("level") * F.col("weight")).alias("target")))


def take_below_budget(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the first ``number`` that is not taken, so that sizes below it sum to about ``budget``.

    ``rows`` has (source, number, size); ``budgets`` has (source, budget).  The sum misses the
    budget by at most half the size of the rows that share the last number.
    """
    bounds = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        open_rows = rows.alias("r").join(bounds.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source"))
                                         & (F.shiftright("r.number", shift + LEVEL_BITS) == F.col("b.prefix")))
        histogram = (open_rows.groupBy("b.source", "b.left", F.shiftright("r.number", shift).alias("bucket"))
                     .agg(F.sum("r.size").alias("size")))
        running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        reached = F.col("running") - (F.col("size") / 2 if level == LEVELS else F.lit(0)) > F.col("left")
        cut = F.min(F.when(reached, F.struct("bucket", (F.col("left") - F.col("running") + F.col("size")).alias("left"))))
        bounds = (histogram.withColumn("running", running).groupBy("source")
                  .agg(cut.alias("cut"), (F.max("bucket") + 1).alias("next"))
                  .select("source", F.coalesce("cut.left", F.lit(0.0)).alias("left"),
                          F.coalesce("cut.bucket", "next").alias("prefix")))
    return bounds.select("source", F.col("prefix").alias("threshold"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """How often the mix takes each document.

    Returns ``docs`` with size (words), source_size, target (of its source) and copies, from 0 to
    ``most``.  A source whose target exceeds its size gives every document once and some again.
    A null text has size 0; null sources form one source; equal rows are taken alike; an empty
    table gives an empty result.  Columns of ``docs`` named like those added are left out.
    """
    docs = docs.drop(*ADDED)
    place = free_name(docs, "number")
    number = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - LEVELS * LEVEL_BITS)
    sized = docs.select("*", n_words(F.col("text")).alias("size"), number.alias(place))
    narrow = stored(sized.select("source", F.col(place).alias("number"), "size"))
    totals = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = stored(targets.withColumn("whole", whole).withColumn(
        "budget", F.col("target") - F.col("whole") * F.col("source_size")))
    cuts = take_below_budget(narrow, targets.select("source", "budget"))
    same = F.col("t.source").eqNullSafe(F.col("c.source"))
    plan = stored(targets.alias("t").join(cuts.alias("c"), same, "left").select(
        "t.*", F.coalesce("c.threshold", F.lit(0)).alias("threshold")))
    if plan.count() <= SENT_WHOLE:
        plan = F.broadcast(plan)
    again = (F.col(f"d.{place}") < F.col("p.threshold")).cast("int")
    return sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        *[f"d.`{c}`" for c in docs.columns], "d.size", "p.source_size", "p.target",
        (F.col("p.whole") + again).cast("int").alias("copies"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents: the words taken from each."""
    mixed = mix(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")
