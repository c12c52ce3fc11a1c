"""Kernels every profile shares: missing values, text rendering and long form.

``discrete_long`` and ``numeric_long`` turn many columns into one
``(column_name, value)`` stream with a single ``unpivot`` (an Expand node), so
that one scan and one partially aggregated shuffle serve every column at once
instead of one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylens.session import stored

FLOATING = (T.DoubleType, T.FloatType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating column."""
    c = F.col(name)
    if isinstance(dtype_of(df, name), FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


# Most rows of a partition that a model fit keeps in memory and reads again and again.
MOST_ROWS = 1_000_000


def spread(df: DataFrame, rows: int = 0, most_rows: int = MOST_ROWS) -> DataFrame:
    """Give CPU-heavy work at least one partition per core and, if ``rows`` are counted, per ``most_rows`` of them.

    Wide explodes (column pairs, long forms) and iterative model fits do
    many times more work than the scan.  An input with fewer partitions than
    the cluster's default parallelism (for example one large row group) is
    repartitioned round-robin first; an input already split finer is left
    alone, so large tables pay no extra shuffle.  Where it does shuffle, the
    callers' work after it (a 100-fold explode, tens of passes of a fit)
    outweighs moving the input once.
    """
    target = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / most_rows))
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating columns among ``columns`` (default all)."""
    names = list(columns) if columns is not None else df.columns
    fixes = {
        n: F.when(F.isnan(n), F.lit(None)).otherwise(F.col(n))
        for n in names
        if isinstance(dtype_of(df, n), FLOATING)
    }
    return df.withColumns(fixes) if fixes else df


def as_text(df: DataFrame, name: str) -> Column:
    """A value as text: integers in plain decimal, text unchanged."""
    return F.col(name).cast("string")


def discrete_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                  value_name: str = "level") -> DataFrame:
    """One row per input row and column: ``keep..., column_name, <value_name>`` as text."""
    return spread(df).select(*keep, *[as_text(df, c).alias(c) for c in columns]).unpivot(
        list(keep), list(columns), "column_name", value_name)


def numeric_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                 value_name: str = "value") -> DataFrame:
    """One row per input row and column: ``keep..., column_name, <value_name>`` as double.

    NaN becomes NULL on the way.
    """
    exprs = []
    for c in columns:
        v = F.col(c).cast("double")
        exprs.append(F.when(F.isnan(v), F.lit(None)).otherwise(v).alias(c))
    return spread(df).select(*keep, *exprs).unpivot(list(keep), list(columns), "column_name",
                                                    value_name)


def one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The right side is an ungrouped aggregate, so it has exactly one row and
    broadcasting it is always safe; this keeps the plan lazy instead of
    collecting the statistic to the driver.
    """
    return df.crossJoin(F.broadcast(one_row))


def unordered_pairs(columns: Sequence[str], diagonal: bool = False) -> list[tuple[str, str]]:
    cols = list(columns)
    out = []
    for i, a in enumerate(cols):
        for b in cols[i if diagonal else i + 1:]:
            out.append((a, b))
    return out


def mirror_pairs(df: DataFrame, swap: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Add the (col_b, col_a) twin of every off-diagonal (col_a, col_b) row.

    ``swap`` lists further column pairs to exchange in the twin rows.
    """
    renames = {"col_a": F.col("col_b"), "col_b": F.col("col_a")}
    for x, y in swap:
        renames[x] = F.col(y)
        renames[y] = F.col(x)
    twins = df.where(F.col("col_a") != F.col("col_b")).select(
        *[renames.get(c, F.col(c)).alias(c) for c in df.columns])
    return df.unionByName(twins)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL matches NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"__rk_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__rk_{k}" for k in keys])


# Rows that ``count_pairs`` counts at once.
COUNTED_ROWS = 1 << 18


def _gathered(batches: Iterator[pa.RecordBatch], least_rows: int) -> Iterator[pa.Table]:
    """Batches put together to tables of ``least_rows`` or more; the last may be smaller."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= least_rows:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def count_pairs(df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]], cast: str,
                marked: Column | None = None) -> DataFrame:
    """How many rows have each combination of two values: ``__p, v0, v1, rows, marked``.

    ``__p`` is the pair's index in ``pairs``, ``v0`` and ``v1`` are its values as type ``cast``, and
    ``marked`` is how many of the rows meet that condition.  Rows where either value is NULL are left
    out.  Tasks count their own rows, so that only counts are shuffled and no row is repeated per pair.
    Turn ``__p`` back into names with ``pair_names``.
    """
    places = [(columns.index(a), columns.index(b)) for a, b in pairs]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, COUNTED_ROWS):
            *values, mark = (pa.concat_arrays(c.chunks) for c in table.columns)
            coded = [v.dictionary_encode() for v in values]
            levels = [c.dictionary for c in coded]
            # The code after the last level stands for NULL.
            codes = [c.indices.fill_null(len(c.dictionary)).to_numpy().astype(np.int64) for c in coded]
            mark = mark.to_numpy(zero_copy_only=False).astype(np.int64)
            for p, (i, j) in enumerate(places):
                wide = len(levels[j]) + 1
                cells, n = (codes[i] * wide + codes[j]) * 2 + mark, (len(levels[i]) + 1) * wide * 2
                if n <= 4 * len(cells):
                    counts = np.bincount(cells, minlength=n)
                    found = np.flatnonzero(counts)
                    counts = counts[found]
                else:
                    found, counts = np.unique(cells, return_counts=True)
                a, b, is_marked = found // 2 // wide, found // 2 % wide, found % 2
                given = (a < len(levels[i])) & (b < len(levels[j]))
                a, b, counts, is_marked = a[given], b[given], counts[given], is_marked[given]
                yield pa.RecordBatch.from_pydict({
                    "__p": pa.array(np.full(len(a), p), pa.int32()), "v0": levels[i].take(pa.array(a)),
                    "v1": levels[j].take(pa.array(b)), "rows": pa.array(counts, pa.int64()),
                    "marked": pa.array(counts * is_marked, pa.int64())})

    mark = F.lit(False) if marked is None else F.coalesce(marked, F.lit(False))
    base = spread(df).select(*[F.col(c).cast(cast).alias(f"__x{i}") for i, c in enumerate(columns)], mark.alias("__mark"))
    return (base.mapInArrow(count, f"__p int, v0 {cast}, v1 {cast}, rows long, marked long")
            .groupBy("__p", "v0", "v1").agg(F.sum("rows").alias("rows"), F.sum("marked").alias("marked")))


def pair_names(pairs: Sequence[tuple[str, ...]], position: int) -> Column:
    """The name at ``position`` of combination ``__p``."""
    return F.element_at(F.array(*[F.lit(p[position]) for p in pairs]), F.col("__p") + 1)


# Largest side, in rows, that ``sized_broadcast`` lets Spark broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def sized_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A join side that is broadcast only when its counted size allows.

    The side (an aggregate such as per-group statistics) is checkpointed to
    the shared folder once, counted, and hinted for broadcast up to
    ``max_rows``; a larger side is left to a shuffle join.
    """
    kept = stored(small)
    return F.broadcast(kept) if kept.count() <= max_rows else kept
