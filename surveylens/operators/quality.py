"""Data quality: conformance to a field catalog, quarantine, unseen values, drift.

The catalog is a small metadata table (one row per field); its rules are
read once and turned into column expressions, so checking a table is one
scan with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylens.functions.columns import FLOATING, discrete_long, nan_to_null, one_row_join
from surveylens.sources import storage


@dataclass(frozen=True)
class FieldRule:
    name: str
    role: str
    minimum: float | None
    maximum: float | None
    allowed: tuple[str, ...] | None


def catalog_rules(catalog: DataFrame, roles: Sequence[str] | None = None,
                  columns: Sequence[str] | None = None) -> list[FieldRule]:
    """Rules of the catalog's fields, in catalog order, optionally filtered."""
    rows = catalog.orderBy("position").select(
        "field_name", "role", "declared_min", "declared_max", "allowed_values").collect()
    out = []
    for r in rows:
        if roles is not None and r["role"] not in roles:
            continue
        if columns is not None and r["field_name"] not in columns:
            continue
        allowed = tuple(r["allowed_values"]) if r["allowed_values"] is not None else None
        out.append(FieldRule(r["field_name"], r["role"], r["declared_min"], r["declared_max"],
                             allowed))
    return out


def _value(df: DataFrame, name: str) -> F.Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOATING):
        return F.when(F.isnan(c), F.lit(None)).otherwise(c)
    return c


def out_of_range(df: DataFrame, rule: FieldRule) -> F.Column:
    """True for a present value below the declared minimum or above the maximum."""
    x = _value(df, rule.name)
    cond = F.lit(False)
    if rule.minimum is not None:
        cond = cond | (x.cast("double") < F.lit(rule.minimum))
    if rule.maximum is not None:
        cond = cond | (x.cast("double") > F.lit(rule.maximum))
    return F.coalesce(cond, F.lit(False))


def unknown_level(df: DataFrame, rule: FieldRule) -> F.Column:
    """True for a present value that is not exactly one of the declared levels."""
    if rule.allowed is None:
        return F.lit(False)
    x = _value(df, rule.name).cast("string")
    return F.coalesce(~x.isin(*rule.allowed), F.lit(False))


def breaks(df: DataFrame, rule: FieldRule) -> F.Column:
    return out_of_range(df, rule) | unknown_level(df, rule)


def conformance_report(df: DataFrame, rules: Sequence[FieldRule], split: str = "split") -> DataFrame:
    """Per split and field: rows, NULLs, out-of-range values, undeclared levels, distinct values."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for r in rules:
        x = _value(df, r.name)
        aggs.append(F.struct(
            F.lit(r.name).alias("field_name"),
            F.count_if(x.isNull()).cast("long").alias("nulls"),
            F.count_if(out_of_range(df, r)).cast("long").alias("out_of_range"),
            F.count_if(unknown_level(df, r)).cast("long").alias("unknown_level"),
            F.count_distinct(x).cast("long").alias("distinct_values")).alias(f"__f{len(aggs)}"))
    g = df.groupBy(split).agg(*aggs)
    structs = [c for c in g.columns if c.startswith("__f")]
    out = g.select(split, "__rows", F.explode(F.array(*structs)).alias("__s"))
    return out.select("__s.field_name", split, F.col("__rows").alias("rows"), "__s.nulls",
                      "__s.out_of_range", "__s.unknown_level", "__s.distinct_values")


def with_reasons(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Add ``reasons``: the names of the fields a row breaks, sorted, each once."""
    names = F.array(*[F.when(breaks(df, r), F.lit(r.name)) for r in rules])
    return df.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(names))))


def quarantine(df: DataFrame, rules: Sequence[FieldRule], output: str,
               keys: Sequence[str] = ("split", "row_index", "id")) -> tuple[str, str]:
    """Write rows breaking the catalog with their reasons, and the other rows unchanged.

    ``output/quarantined`` holds ``keys`` and ``reasons`` of each breaking
    row; ``output/clean`` holds every other row with its original columns.
    The flagged rows are kept cached for the two writes, so the input is
    checked once.  Both tables are replaced on a rerun.
    """
    flagged = with_reasons(df, rules).persist()
    try:
        bad = flagged.where(F.size("reasons") > 0).select(*keys, "reasons")
        good = flagged.where(F.size("reasons") == 0).select(*df.columns)
        storage.claim(df.sparkSession, output)
        storage.replace(bad, bad.write, f"{output}/quarantined")
        storage.replace(good, good.write, f"{output}/clean")
        storage.mark(df.sparkSession, output)
    finally:
        flagged.unpersist()
    return f"{output}/quarantined", f"{output}/clean"


def unseen_values(train: DataFrame, target: DataFrame, text: Sequence[str],
                  numbers: Sequence[str]) -> DataFrame:
    """Target values a model fitted on ``train`` has not seen.

    Text: levels absent from training ('new_level').  Numbers: values below
    the training minimum or above the maximum ('below_range',
    'above_range').  NULL is never unseen.  Returns
    ``column_name, value, kind, val_rows``.
    """
    parts = []
    if text:
        seen = discrete_long(train, text).where(F.col("level").isNotNull()).select(
            "column_name", "level").distinct()
        counts = (discrete_long(target, text).where(F.col("level").isNotNull())
                  .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("val_rows")))
        parts.append(counts.join(seen, ["column_name", "level"], "left_anti").select(
            "column_name", F.col("level").alias("value"), F.lit("new_level").alias("kind"),
            "val_rows"))
    if numbers:
        t = nan_to_null(train, numbers)
        stats = t.agg(*[F.min(F.col(c).cast("double")).alias(f"__lo_{c}") for c in numbers],
                      *[F.max(F.col(c).cast("double")).alias(f"__hi_{c}") for c in numbers])
        v = nan_to_null(target, numbers)
        cells = F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
            F.when(F.col(c).cast("double") < F.col(f"__lo_{c}"), F.lit("below_range"))
            .when(F.col(c).cast("double") > F.col(f"__hi_{c}"), F.lit("above_range"))
            .alias("kind")) for c in numbers])
        ex = one_row_join(v.select(*numbers), stats).select(F.explode(cells).alias("__c")) \
            .select("__c.*").where(F.col("kind").isNotNull())
        parts.append(ex.groupBy("column_name", "value", "kind").agg(
            F.count(F.lit(1)).alias("val_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def level_shift(df: DataFrame, columns: Sequence[str], split: str, first: str,
                second: str) -> DataFrame:
    """Level shares of each column in two splits, their gap and the total variation.

    NULL is a level of its own.  ``total_variation`` is half the sum of the
    absolute share differences over a column's levels.
    """
    df = nan_to_null(df, columns)
    counts = (discrete_long(df, columns, keep=[split]).groupBy("column_name", "level")
              .agg(F.count_if(F.col(split) == first).cast("long").alias("__a"),
                   F.count_if(F.col(split) == second).cast("long").alias("__b")))
    totals = df.agg(F.count_if(F.col(split) == first).alias("__na"),
                    F.count_if(F.col(split) == second).alias("__nb"))
    j = one_row_join(counts, totals)
    a_share = F.col("__a") / F.col("__na")
    b_share = F.col("__b") / F.col("__nb")
    out = j.select("column_name", "level", F.col("__a").alias(f"{first}_rows"),
                   F.col("__b").alias(f"{second}_rows"), a_share.alias(f"{first}_share"),
                   b_share.alias(f"{second}_share"), F.abs(b_share - a_share).alias("abs_diff"))
    # The window runs over the aggregated levels of one column.
    return out.withColumn("total_variation",
                          0.5 * F.sum("abs_diff").over(Window.partitionBy("column_name")))

