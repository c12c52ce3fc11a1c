"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Both the positives of an anchor and the negatives near each positive are the
first rows of a window of scores.  Windows are filled by threshold joins: all
rows that score at least a threshold are found, and as long as a window isn't
full, its threshold is lowered.

A join compares blocks of rows with blocks of anchors.  The rows of a block
stand in an inverted index, which lists for each segment of dimensions the rows
that need it: a row's last dimensions are left out if, by their norm, they
cannot reach the threshold on their own.  Scores add up segment by segment, and
a pair is dropped once the norms of what remains cannot lift it to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens.llm.text import read
from surveylens.session import stored

BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4_096
#: How far down its window a threshold lies, one value for each join.
DEPTHS = (0.2, 0.35, 1.0)
SEGMENT = 16
STEP_ANCHORS = 64
FEW = 1 / 16  # of all pairs: below this share, pairs are followed one by one
ANY_SCORE = float(1 << 60)
HITS = "anchor_id long, high double, id long, score double"


def tail_norms(vectors: np.ndarray, starts: range) -> np.ndarray:
    """Norm of each vector from each start on; 0 in the last column, after the end."""
    squares = np.add.reduceat(vectors ** 2, list(starts), axis=1) if len(starts) else np.zeros((len(vectors), 0))
    tails = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9)
    return np.concatenate([tails, np.zeros((len(vectors), 1))], axis=1)


def scores_above(anchors: np.ndarray, thresholds: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the rows whose inner product reaches its threshold: (anchor, row numbers, scores)."""
    if not len(rows) or not len(anchors):
        return
    # Dimensions that weigh most come first, so that little remains after a few.
    order = np.argsort(-(anchors ** 2).sum(0) * (rows ** 2).sum(0), kind="stable")
    anchors, rows = anchors[:, order], rows[:, order]
    starts = range(0, rows.shape[1], SEGMENT)
    anchor_tails, row_tails = tail_norms(anchors, starts), tail_norms(rows, starts)
    needed = (row_tails * anchor_tails.max(0) >= thresholds.min()).sum(1).clip(max=len(starts))
    by_need = np.argsort(-needed, kind="stable")
    rows, row_tails, needed = rows[by_need], row_tails[by_need], needed[by_need]
    listed = [int((needed > s).sum()) for s in range(len(starts))]
    index = [np.ascontiguousarray(rows[:n, a:a + SEGMENT].T) for n, a in zip(listed, starts, strict=True)]
    for begin in range(0, len(anchors), STEP_ANCHORS):
        own, least = anchors[begin:begin + STEP_ANCHORS], thresholds[begin:begin + STEP_ANCHORS, None]
        tails = anchor_tails[begin:begin + STEP_ANCHORS]
        scores = np.zeros((len(own), len(rows)))
        for s, postings in enumerate(index):
            scores[:, :listed[s]] += own[:, starts[s]:starts[s] + SEGMENT] @ postings
            done = np.minimum(needed, s + 1)
            rest = tails[:, done] * row_tails[np.arange(len(rows)), done]
            alive = scores + rest >= least
            if np.count_nonzero(alive) <= FEW * alive.size:
                who, what = np.nonzero(alive)
                score = np.einsum("ij,ij->i", own[who], rows[what])
                break
        else:  # most pairs are still alive: add what the index left out for all of them
            for s, n in enumerate(listed):
                scores[:, n:] += own[:, starts[s]:starts[s] + SEGMENT] @ rows[n:, starts[s]:starts[s] + SEGMENT].T
            who, what = np.nonzero(scores >= least)
            score = scores[who, what]
        keep = score >= least[who, 0]
        who, what, score = who[keep], by_need[what[keep]], score[keep]
        edges = np.searchsorted(who, np.arange(len(own) + 1))
        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
            if b > a:
                yield begin + i, what[a:b], score[a:b]


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def _search(take: int, same_label: bool):
    """Compare a block of rows with a block of windows: the first ``take`` rows of the block for each window."""

    def search(rows: pa.Table, windows: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(windows):
            ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
            owner, label, low, high, least = (windows.column(c).to_numpy() for c in ("anchor_id", "label", "low", "high", "least"))
            # Windows of an anchor follow each other; it is compared once, with the lowest of their thresholds.
            by_owner = np.argsort(owner, kind="stable")
            first = np.flatnonzero(np.diff(owner[by_owner], prepend=owner[by_owner[0]] - 1))
            lowest = np.minimum.reduceat(least[by_owner], first)
            edges = [*first, len(owner)]
            for i, at, score in scores_above(_matrix(windows)[by_owner[first]], lowest, _matrix(rows)):
                own = by_owner[edges[i]:edges[i + 1]]
                fits = (labels[at] == label[own[0]]) == same_label
                fits &= ids[at] != owner[own[0]]
                at, score = at[fits], score[fits]
                order = np.lexsort((ids[at], -score))
                at, score = at[order], score[order]
                for w in own:
                    begin = np.searchsorted(-score, -high[w])
                    end = min(begin + take, np.searchsorted(-score, -max(low[w], least[w]), "right"))
                    if end > begin:
                        found.append((np.full(end - begin, owner[w]), np.full(end - begin, high[w]), ids[at[begin:end]], score[begin:end]))
        parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[]] * 4
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(parts, (pa.int64(), pa.float64(), pa.int64(), pa.float64()), strict=True)],
                                    ["anchor_id", "high", "id", "score"])

    return search


def fill_windows(rows: DataFrame, windows: DataFrame, take: int, same_label: bool) -> DataFrame:
    """The first ``take`` rows of every window of scores: (anchor_id, high, rank, id, score).

    ``rows`` has (id, label, vector), ``windows`` (anchor_id, label, vector, low, high), one row for
    each anchor and ``high``.  A window takes rows with the anchor's label, or with another one, that
    score from ``low`` to ``high``; higher scores come first and smaller ids before larger ones.
    """
    n_rows, longest = rows.agg(F.count(F.lit(1)), F.max(_norm(F.col("vector")))).first()
    row_blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // BLOCK_ROWS))
    reach = _norm(F.col("vector")) * float(longest or 0) * (1 + 1e-9) + 1
    top, bottom = F.least("high", reach), F.greatest("low", -reach)
    in_window = Window.partitionBy("anchor_id", "high").orderBy(F.col("score").desc(), "id")
    left, found = windows, []
    for depth in DEPTHS:
        anchor_blocks = max(1, -(-left.select("anchor_id").distinct().count() // BLOCK_ANCHORS))
        dealt = (rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)))
                 .withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))))
        asked = (left.withColumn("least", bottom if depth == DEPTHS[-1] else top - depth * (top - bottom))
                 .withColumn("anchor_block", F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks)))
                 .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))))
        keys = [F.col("row_block").cast("int"), F.col("anchor_block").cast("int")]
        hits = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search(take, same_label), HITS)
        hits = stored(hits.withColumn("rank", F.row_number().over(in_window)).filter(F.col("rank") <= take))
        if depth == DEPTHS[-1]:
            found.append(hits)
            break
        full = hits.filter(F.col("rank") == take).select("anchor_id", "high")
        found.append(hits.join(full, ["anchor_id", "high"], "left_semi"))
        left = stored(left.join(full, ["anchor_id", "high"], "left_anti"))
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def _norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   most_percent: int = 100) -> DataFrame:
    """The hardest negatives near each positive of every anchor, from rows (id, label, vector) of whole numbers.

    An anchor's positives are the ``positives`` other rows of its label that score highest with it.  Near
    each of them, the ``negatives`` highest rows of other labels are taken whose score is
    ``least_percent`` to ``most_percent`` of the positive's; a positive with a negative score has none.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without id, label or vector, or with a null or non-finite component, take no part.  Shorter
    vectors count as if zeros followed.  Of anchors with the same id, one counts.  Scores are exact below
    2 ** 53.
    """
    whole = F.coalesce(F.forall("vector", lambda x: F.abs(x) < float("inf")), F.lit(False))
    rows = (vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & whole)
            .select("id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"),
                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))
    rows = stored(rows.withColumn("vector", F.concat("vector", missing)))
    anchors = (rows.filter("is_anchor").groupBy(F.col("id").alias("anchor_id"))
               .agg(F.min(F.struct("label", "vector")).alias("own")).select("anchor_id", "own.*"))
    rows = rows.drop("is_anchor")
    everything = anchors.withColumns({"low": F.lit(-ANY_SCORE), "high": F.lit(ANY_SCORE)})
    near = stored(fill_windows(rows, everything, positives, same_label=True).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").cast("long").alias("positive_score")))
    score = F.col("positive_score")
    bounded = near.withColumn("low", F.ceil(score * least_percent / 100).cast("double")).withColumn(
        "high", F.floor(score * most_percent / 100).cast("double"))
    windows = stored(bounded.filter("low <= high").select("anchor_id", "low", "high").distinct().join(anchors, "anchor_id"))
    hits = fill_windows(rows, windows, negatives, same_label=False)
    return bounded.join(hits, ["anchor_id", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").cast("long").alias("negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh row's label is shifted to the next, as noise."""
    rows = read(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * 256).cast("double")))
    rows = rows.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)
