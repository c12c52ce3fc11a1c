"""Association and dependence between columns, and with the label.

Every measure is computed from sufficient statistics aggregated in Spark:
contingency cells for chi-square, Spearman and Kendall; group moments for
the correlation ratio; co-moments for Pearson.  Only those small tables are
combined afterwards, so no measure needs the rows of a column in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylens.functions.columns import (
    count_pairs,
    discrete_long,
    mirror_pairs,
    nan_to_null,
    numeric_long,
    one_row_join,
    pair_names,
    spread,
    unordered_pairs,
)
from surveylens.functions.stats import chi2_upper_tail, correlation_ratio
from surveylens.session import stored


# --------------------------------------------------------------------------- cells

def pair_cells(df: DataFrame, columns: Sequence[str], diagonal: bool = False,
               as_text: bool = True) -> DataFrame:
    """Counts of each value combination for every unordered pair of columns.

    Rows where either value is NULL (or NaN) are left out.  Returns
    ``col_a, col_b, level_a, level_b, rows``.
    """
    df = nan_to_null(df, columns)
    pairs = unordered_pairs(columns, diagonal=diagonal)
    counts = count_pairs(df, columns, pairs, "string" if as_text else "double")
    return counts.select(pair_names(pairs, 0).alias("col_a"), pair_names(pairs, 1).alias("col_b"),
                         F.col("v0").alias("level_a"), F.col("v1").alias("level_b"), "rows")


def _zero_filled(cells: DataFrame) -> DataFrame:
    """Complete each pair's table: every level of col_a with every level of col_b.

    Level sets come from the pair's own cells (rows with both values).
    """
    la = cells.select("col_a", "col_b", "level_a").distinct()
    lb = cells.select("col_a", "col_b", "level_b").distinct()
    grid = la.join(lb, ["col_a", "col_b"])
    keys = ["col_a", "col_b", "level_a", "level_b"]
    return grid.join(cells, keys, "left").select(
        *keys, F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))


def contingency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cross-tabulation of every unordered column pair, empty combinations included."""
    return _zero_filled(pair_cells(df, columns))


def chi_square_matrix(df: DataFrame, columns: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence for every ordered pair, diagonal included.

    Expected counts come from the margins of each pair's table, empty cells
    included.  With one degree of freedom Yates' continuity correction
    applies: each term uses max(|O - E| - 0.5, 0).  dof = 0 gives chi2 = 0
    and p = 1.
    """
    full = _zero_filled(pair_cells(df, columns, diagonal=True))
    pair = ["col_a", "col_b"]
    wp = Window.partitionBy(*pair)
    wa = Window.partitionBy(*pair, "level_a")
    wb = Window.partitionBy(*pair, "level_b")
    # Windows here run over the aggregated cells of one pair, not over data rows.
    cells = full.select(
        *pair, "rows",
        F.sum("rows").over(wa).alias("__ra"), F.sum("rows").over(wb).alias("__cb"),
        F.sum("rows").over(wp).alias("__n"),
        F.size(F.collect_set("level_a").over(wp)).alias("__r"),
        F.size(F.collect_set("level_b").over(wp)).alias("__c"))
    dof = (F.col("__r") - 1) * (F.col("__c") - 1)
    e = F.col("__ra") * F.col("__cb") / F.col("__n")
    dev = F.abs(F.col("rows") - e)
    dev = F.when(dof == 1, F.greatest(dev - F.lit(0.5), F.lit(0.0))).otherwise(dev)
    stats = cells.withColumn("__term", F.when(e > 0, dev * dev / e).otherwise(F.lit(0.0))) \
        .groupBy(*pair).agg(F.sum("__term").alias("chi2"), F.first(dof).cast("int").alias("dof"))
    stats = stats.withColumn("chi2", F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("chi2")))
    p = chi2_upper_tail(F.col("chi2"), F.col("dof"))
    out = stats.select(*pair, "chi2", "dof", p.alias("p_value"))
    out = out.withColumn("dependent", F.col("p_value") < F.lit(alpha))
    return mirror_pairs(out)


# --------------------------------------------------------------------------- correlation ratio

def correlation_ratio_matrix(df: DataFrame, categories: Sequence[str],
                             measures: Sequence[str]) -> DataFrame:
    """eta of every measure grouped by every category, on pairwise-complete rows.

    One aggregation per (category, level) computes count, mean and population
    variance of all measures at once.
    """
    df = nan_to_null(df, [*categories, *measures])
    cats = F.array(*[F.struct(F.lit(c).alias("col_a"), F.col(c).cast("string").alias("__lvl"))
                     for c in categories])
    ex = spread(df).select(F.explode(cats).alias("__c"), *[F.col(m).cast("double").alias(m)
                                                  for m in measures]) \
        .select("__c.*", *measures).where(F.col("__lvl").isNotNull())
    aggs = []
    for m in measures:
        aggs.append(F.struct(F.lit(m).alias("col_b"), F.count(m).alias("n"),
                             F.avg(m).alias("mean"), F.var_pop(m).alias("var_pop")))
    groups = ex.groupBy("col_a", "__lvl").agg(F.array(*aggs).alias("__m")) \
        .select("col_a", F.inline("__m"))
    return _every_pair(correlation_ratio(groups, ["col_a", "col_b"]),
                       [(c, m) for c in categories for m in measures])


def label_correlation_ratios(df: DataFrame, features: Sequence[str], scales: dict[str, str],
                             label: str, positive: str) -> DataFrame:
    """How strongly each feature goes with the label, as a correlation ratio.

    Discrete (nominal or ordinal) features: eta of the 0/1 label indicator
    grouped by the feature's value.  Numerical features: eta of the feature
    grouped by the label.  Both use rows where the feature is non-NULL.
    Returns ``feature, scale, measure, value``.
    """
    df = nan_to_null(df, features)
    y = F.coalesce((F.col(label) == F.lit(positive)).cast("double"), F.lit(0.0))
    discrete = [f for f in features if scales[f] != "numerical"]
    numerical = [f for f in features if scales[f] == "numerical"]
    parts = []
    if discrete:
        long = discrete_long(df.select(*discrete, y.alias("__y")), discrete, keep=["__y"])
        g = long.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
            F.count(F.lit(1)).alias("n"), F.avg("__y").alias("mean"),
            F.var_pop("__y").alias("var_pop"))
        parts.append(correlation_ratio(g, ["column_name"]).select(
            "column_name", F.lit("eta_label").alias("measure"), F.col("eta").alias("value")))
    if numerical:
        long = numeric_long(df, numerical, keep=[label]).where(F.col("value").isNotNull())
        g = long.groupBy("column_name", label).agg(
            F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
            F.var_pop("value").alias("var_pop"))
        parts.append(correlation_ratio(g, ["column_name"]).select(
            "column_name", F.lit("eta_feature").alias("measure"), F.col("eta").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    spark = df.sparkSession
    scale_df = spark.createDataFrame([(f, scales[f]) for f in features],
                                     "column_name string, scale string")
    # Every feature gets a row, even one with no non-NULL value.
    return scale_df.join(out, "column_name", "left").select(
        F.col("column_name").alias("feature"), "scale",
        F.coalesce("measure", F.when(F.col("scale") == "numerical", F.lit("eta_feature"))
                   .otherwise(F.lit("eta_label"))).alias("measure"), "value")


def rank_by_value(df: DataFrame, name: str = "feature") -> DataFrame:
    """Add ``rank``: 1 for the largest value, ties by name, NULL values last.

    The input is one row per feature, so the global ordering is tiny.
    """
    w = Window.orderBy(F.col("value").desc_nulls_last(), F.col(name).asc())
    return df.withColumn("rank", F.row_number().over(w))


# --------------------------------------------------------------------------- correlations

def _bounded(r: F.Column) -> F.Column:
    """A correlation without the rounding errors beyond -1 and 1."""
    return F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))


def _every_pair(found: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add the pairs of columns without a complete row: 0 rows and no value."""
    wanted = found.sparkSession.createDataFrame([tuple(p) for p in pairs], "col_a string, col_b string")
    return wanted.join(found, ["col_a", "col_b"], "left").select(
        *[F.coalesce("rows", F.lit(0).cast("long")).alias(c) if c == "rows" else c for c in found.columns])


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, diagonal included, on pairwise-complete rows.

    Uses the co-moment aggregates (``regr_sxy`` and friends), which count
    only rows where both values are present, all in one aggregation.
    """
    df = nan_to_null(df, columns)
    pairs = unordered_pairs(columns, diagonal=True)
    structs = []
    for a, b in pairs:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
        r = F.when((sxx > 0) & (syy > 0), _bounded(sxy / F.sqrt(sxx * syy)))
        if a == b:
            r = F.when(sxx > 0, F.lit(1.0))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                r.alias("r"),
                                F.regr_count(y, x).alias("rows")))
    out = df.agg(F.array(*structs).alias("__s")).select(F.inline("__s"))
    return mirror_pairs(out)


def _mid_ranks(cells: DataFrame, side: str) -> DataFrame:
    """Average 1-based rank of each value of one side of each pair's cells."""
    pair = ["col_a", "col_b"]
    marg = cells.groupBy(*pair, f"level_{side}").agg(F.sum("rows").alias("__t"))
    w = Window.partitionBy(*pair).orderBy(f"level_{side}").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return marg.select(*pair, f"level_{side}", "__t",
                       (F.sum("__t").over(w) - (F.col("__t") - 1) / 2.0).alias(f"__rank_{side}"))


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spearman rho for every ordered pair, ranks averaged over ties.

    Ranks are taken within each pair's complete rows, from the pair's
    contingency cells: a value's mid-rank is its running count minus
    (ties - 1)/2.  rho is the count-weighted Pearson correlation of the
    centred ranks.  Suited to discrete columns such as ratings, where the
    cells are few.
    """
    pair = ["col_a", "col_b"]
    # Several steps read the small cell table: materialise it once.
    cells = stored(pair_cells(df, columns, diagonal=True, as_text=False))
    ra = _mid_ranks(cells, "a").drop("__t")
    rb = _mid_ranks(cells, "b").drop("__t")
    ranked = cells.join(ra, [*pair, "level_a"]).join(rb, [*pair, "level_b"])
    n = F.sum("rows").over(Window.partitionBy(*pair))
    centred = ranked.withColumn("__mid", (n + 1) / 2.0)
    da = F.col("__rank_a") - F.col("__mid")
    db = F.col("__rank_b") - F.col("__mid")
    out = centred.groupBy(*pair).agg(
        F.sum(F.col("rows") * da * db).alias("__sab"), F.sum(F.col("rows") * da * da).alias("__saa"),
        F.sum(F.col("rows") * db * db).alias("__sbb"), F.sum("rows").cast("long").alias("rows"))
    rho = F.when((F.col("__saa") > 0) & (F.col("__sbb") > 0),
                 _bounded(F.col("__sab") / F.sqrt(F.col("__saa") * F.col("__sbb"))))
    rho = F.when(F.col("col_a") == F.col("col_b"), F.when(F.col("__saa") > 0, F.lit(1.0))) \
        .otherwise(rho)
    pairs = unordered_pairs(columns, diagonal=True)
    return mirror_pairs(_every_pair(out.select(*pair, rho.alias("rho"), "rows"), pairs))


def kendall_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Kendall tau-b for every ordered pair, diagonal included.

    C - D is computed from 2-D prefix sums over each pair's zero-filled
    contingency grid: a cell (x, y) with n rows is concordant with the rows
    below-left of it and discordant with those above-left.  No pairs of rows
    or of cells are ever formed.
    """
    pair = ["col_a", "col_b"]
    # Several steps read the small cell table: materialise it once.
    cells = stored(pair_cells(df, columns, diagonal=True, as_text=False))
    xs = cells.select(*pair, "level_a").distinct().withColumn(
        "__rx", F.dense_rank().over(Window.partitionBy(*pair).orderBy("level_a")))
    ys = cells.select(*pair, "level_b").distinct().withColumn(
        "__ry", F.dense_rank().over(Window.partitionBy(*pair).orderBy("level_b")))
    grid = xs.join(ys, pair).join(cells, [*pair, "level_a", "level_b"], "left") \
        .withColumn("rows", F.coalesce("rows", F.lit(0).cast("long")).cast("double"))
    by_x = Window.partitionBy(*pair, "__rx").orderBy("__ry").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    by_y = Window.partitionBy(*pair, "__ry").orderBy("__rx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    grid = grid.withColumn("__colcum", F.sum("rows").over(by_x))
    grid = grid.withColumn("__p", F.sum("__colcum").over(by_y))  # P(x, y): x' <= x, y' <= y
    prev_x = Window.partitionBy(*pair, "__ry").orderBy("__rx")
    grid = grid.withColumn("__pl", F.coalesce(F.lag("__p").over(prev_x), F.lit(0.0)))  # P(x-1, y)
    prev_y = Window.partitionBy(*pair, "__rx").orderBy("__ry")
    grid = grid.withColumn("__pll", F.coalesce(F.lag("__pl").over(prev_y), F.lit(0.0)))
    grid = grid.withColumn("__left", F.max("__pl").over(Window.partitionBy(*pair, "__rx")))
    contrib = F.col("rows") * (F.col("__pll") - (F.col("__left") - F.col("__pl")))
    s = grid.groupBy(*pair).agg(F.sum(contrib).alias("__s"), F.sum("rows").alias("__n"))
    ties_a = cells.groupBy(*pair, "level_a").agg(F.sum("rows").cast("double").alias("__t")) \
        .groupBy(*pair).agg(F.sum(F.col("__t") * (F.col("__t") - 1) / 2).alias("__n1"))
    ties_b = cells.groupBy(*pair, "level_b").agg(F.sum("rows").cast("double").alias("__t")) \
        .groupBy(*pair).agg(F.sum(F.col("__t") * (F.col("__t") - 1) / 2).alias("__n2"))
    out = s.join(ties_a, pair).join(ties_b, pair)
    n0 = F.col("__n") * (F.col("__n") - 1) / 2
    den = (n0 - F.col("__n1")) * (n0 - F.col("__n2"))
    tau = F.when(den > 0, _bounded(F.col("__s") / F.sqrt(den)))
    out = out.select(*pair, tau.alias("tau_b"), F.col("__n").cast("long").alias("rows"))
    return mirror_pairs(_every_pair(out, unordered_pairs(columns, diagonal=True)))


# --------------------------------------------------------------------------- conditions

def _condition(df: DataFrame, column: str, value) -> F.Column:
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


def joint_probability(df: DataFrame, label: str, conditions: Sequence[tuple[str, object]]) -> DataFrame:
    """Per class: rows, rows meeting every condition, and their share."""
    all_met = F.lit(True)
    for c, v in conditions:
        all_met = all_met & _condition(df, c, v)
    out = df.groupBy(label).agg(F.count(F.lit(1)).alias("class_rows"),
                                F.count_if(all_met).cast("long").alias("matching"))
    return out.withColumn("joint", F.col("matching") / F.col("class_rows"))


def independence_check(df: DataFrame, label: str, conditions: Sequence[tuple[str, object]],
                       tolerance: float = 0.05) -> DataFrame:
    """Compare each class's joint share with the product of marginal shares.

    Also reports the chained product of the shares meeting the first i
    conditions.  A class passes when |product / joint - 1| <= tolerance, or,
    with joint = 0, when the product is 0 too.
    """
    aggs = [F.count(F.lit(1)).alias("class_rows")]
    prefix = F.lit(True)
    for i, (c, v) in enumerate(conditions):
        m = _condition(df, c, v)
        prefix = prefix & m
        aggs.append(F.count_if(m).alias(f"__m{i}"))
        aggs.append(F.count_if(prefix).alias(f"__p{i}"))
    g = df.groupBy(label).agg(*aggs)
    n = F.col("class_rows")
    k = len(conditions)
    joint = F.col(f"__p{k - 1}") / n
    product = F.lit(1.0)
    chained = F.lit(1.0)
    for i in range(k):
        product = product * (F.col(f"__m{i}") / n)
        chained = chained * (F.col(f"__p{i}") / n)
    out = g.select(label, "class_rows", joint.alias("joint"), product.alias("product"),
                   chained.alias("chained_product"))
    out = out.withColumn("ratio", F.when(F.col("joint") != 0, F.col("product") / F.col("joint")))
    out = out.withColumn("passes", F.when(F.col("joint") == 0, F.col("product") == 0)
                         .otherwise(F.abs(F.col("ratio") - 1) <= F.lit(tolerance)))
    verdict = out.agg(F.bool_and("passes").alias("all_pass"))
    return one_row_join(out, verdict)
