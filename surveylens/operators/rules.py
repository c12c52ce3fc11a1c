"""Association rules: transactions, frequent itemsets, rules and their ranking.

Frequent itemsets come from MLlib's parallel FP-Growth.  Rules are generated
in Spark from the itemsets table: every split of an itemset into antecedent
and consequent is one bit mask, so multi-item consequents are covered too,
and the supports of both sides are found by joining back to the itemsets
(every subset of a frequent itemset is frequent, so the joins always match).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylens.functions.columns import one_row_join, sized_broadcast, spread
from surveylens.session import stored
from surveylens.sources import storage

MOST_TRANSACTIONS = 250_000


def item(column: str, value: F.Column) -> F.Column:
    """The item 'column=value'; NULL when the value is NULL."""
    return F.concat(F.lit(f"{column}="), value.cast("string"))


def to_transactions(df: DataFrame, values: dict[str, F.Column], keep: Sequence[str] = ()) -> DataFrame:
    """One sorted item array per row from ``{column: value expression}``; NULL gives no item."""
    for name in values:
        if "=" in name:
            raise ValueError(f"column name {name!r} contains '='")
    items = F.array_sort(F.array_distinct(F.array_compact(
        F.array(*[item(c, v) for c, v in values.items()]))))
    return df.select(*keep, items.alias("items"))


def frequent_itemsets(transactions: DataFrame, min_support: float) -> DataFrame:
    """Every itemset contained in at least ``min_support`` of the transactions.

    Returns ``items`` (sorted), ``size``, ``rows`` and ``support``.
    """
    n = transactions.count()
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    # FP-Growth keeps the transactions as objects, which are far larger than the stored rows.
    sets = fp.fit(spread(transactions.select("items"), n, MOST_TRANSACTIONS)).freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"),
        F.col("freq").alias("rows"), (F.col("freq") / F.lit(n)).alias("support"))


def _bit(i: F.Column) -> F.Column:
    """Bit ``i`` of the current split mask: 1 puts item ``i`` in the antecedent."""
    return F.pmod(F.floor(F.col("__mask") / F.pow(F.lit(2), i)), F.lit(2))


def association_rules(itemsets: DataFrame, min_lift: float = 1.0) -> DataFrame:
    """All rules A -> C from the itemsets with lift at least ``min_lift``.

    ``itemsets`` needs ``items``, ``rows`` and ``support`` and must hold every
    subset of each itemset.  The lift test runs on counts in exact decimals:
    n(A u C) * N >= min_lift * n(A) * n(C).
    """
    itemsets = stored(itemsets)  # read three times, and mined again each time otherwise
    multi = itemsets.where(F.col("size") >= 2).select(
        "items", F.col("rows").alias("__n_ac"), F.col("support").alias("support"),
        (F.col("rows") / F.col("support")).alias("__total"))
    split = multi.select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"),
                                  F.pow(F.lit(2), F.size("items")).cast("long") - 2))
        .alias("__mask"))
    split = split.select(
        "*", F.filter("items", lambda x, i: _bit(i) == 1).alias("antecedents"),
        F.filter("items", lambda x, i: _bit(i) == 0).alias("consequents"))
    sides = itemsets.select("items", "rows", "support")
    a = sides.select(F.col("items").alias("antecedents"), F.col("rows").alias("__n_a"),
                     F.col("support").alias("antecedent_support"))
    c = sides.select(F.col("items").alias("consequents"), F.col("rows").alias("__n_c"),
                     F.col("support").alias("consequent_support"))
    rules = split.join(a, "antecedents").join(c, "consequents")
    dec = "decimal(38,0)"
    lhs = F.col("__n_ac").cast(dec) * F.round(F.col("__total")).cast(dec)
    rhs = F.col("__n_a").cast(dec) * F.col("__n_c").cast(dec)
    keep = lhs >= rhs if min_lift == 1.0 else (
        lhs.cast("double") >= F.lit(min_lift) * rhs.cast("double"))
    rules = rules.where(keep)
    s, asup, csup = F.col("support"), F.col("antecedent_support"), F.col("consequent_support")
    conf = s / asup
    leverage = s - asup * csup
    zden = F.greatest(s * (1 - asup), asup * (csup - s))
    return rules.select(
        "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
        conf.alias("confidence"), (conf / csup).alias("lift"), leverage.alias("leverage"),
        F.when(conf >= 1.0, F.lit(float("inf"))).otherwise((1 - csup) / (1 - conf))
        .alias("conviction"),
        F.when(zden == 0, F.lit(0.0)).otherwise(leverage / zden).alias("zhangs_metric"))


def containing_rows(itemsets: DataFrame, transactions: DataFrame) -> DataFrame:
    """How many ``transactions`` hold every item of each itemset: (items, rows); itemsets in none are left out.

    Itemsets are indexed by their rarest item, so that a transaction meets an itemset once at most,
    and only if it has that item.  Equal transactions are compared once.
    """
    baskets = stored(transactions.groupBy("items").agg(F.count(F.lit(1)).alias("__n")))
    item_rows = (baskets.select(F.explode("items").alias("__item"), "__n").groupBy("__item").agg(F.sum("__n").alias("__rows")))
    rarest = F.min_by("__item", F.struct("__rows", "__item"))
    index = (itemsets.select("items").distinct().select("items", F.explode("items").alias("__item"))
             .join(item_rows, "__item", "left").groupBy("items").agg(rarest.alias("__item"), F.count("__rows").alias("__known"))
             .where(F.col("__known") == F.size("items")).select(F.col("items").alias("__set"), "__item"))
    met = baskets.select("items", "__n", F.explode("items").alias("__item")).join(sized_broadcast(index), "__item")
    inside = F.size(F.array_except("__set", "items")) == 0
    return met.where(inside).groupBy(F.col("__set").alias("items")).agg(F.sum("__n").alias("rows"))


def check_rules(rules: DataFrame, transactions: DataFrame) -> DataFrame:
    """How rules fare on ``transactions`` they were not mined from.

    Adds to antecedents, consequents, confidence and lift: ``held_rows`` with all antecedents,
    ``held_confidence``, ``held_lift`` and ``holds``, whether that lift is 1 or more, tested on counts.
    They are NULL where no row has the antecedents or, for the lift, the consequents.
    """
    rules = stored(rules.select("antecedents", "consequents", "confidence", "lift"))
    both = F.array_sort(F.array_union("antecedents", "consequents"))
    wanted = rules.select(F.explode(F.array("antecedents", "consequents", both)).alias("items"))
    counts = stored(containing_rows(wanted, transactions))
    total = transactions.agg(F.count(F.lit(1)).alias("__n"))
    out = rules.withColumn("__both", both)
    for side, rows in (("antecedents", "__a"), ("consequents", "__c"), ("__both", "__ac")):
        out = out.join(counts.select(F.col("items").alias(side), F.col("rows").alias(rows)), side, "left").fillna({rows: 0})
    a, c, ac = (F.col(x).cast("decimal(38,0)") for x in ("__a", "__c", "__ac"))
    n = F.col("__n").cast("decimal(38,0)")
    seen = (F.col("__a") > 0) & (F.col("__c") > 0)
    return one_row_join(out, total).select(
        "antecedents", "consequents", "confidence", "lift", F.col("__a").alias("held_rows"),
        F.when(F.col("__a") > 0, F.col("__ac") / F.col("__a")).alias("held_confidence"),
        F.when(seen, F.col("__ac").cast("double") * F.col("__n") / (F.col("__a").cast("double") * F.col("__c"))).alias("held_lift"),
        F.when(seen, ac * n >= a * c).alias("holds"))


def has_item_of(column: str, items: str = "consequents") -> F.Column:
    """True when an item of ``items`` belongs to ``column`` (matched on the name before '=')."""
    return F.exists(items, lambda x: F.substring_index(x, "=", 1) == F.lit(column))


def render(items: str) -> F.Column:
    """Items as 'column = value', sorted, joined by ', '."""
    shown = F.transform(items, lambda x: F.concat(
        F.substring_index(x, "=", 1), F.lit(" = "), F.substr(x, F.instr(x, "=") + 1)))
    return F.array_join(F.array_sort(shown), ", ")


def rank_rules(rules: DataFrame, antecedents: F.Column, consequents: F.Column) -> DataFrame:
    """Number rules 1.. by confidence, then lift (both descending), then the rule text.

    The rule set is bounded by the frequent itemsets, so one ordered window
    is cheap.
    """
    w = Window.orderBy(F.col("confidence").desc(), F.col("lift").desc(),
                       antecedents.asc(), consequents.asc())
    return rules.withColumn("rank", F.row_number().over(w).cast("int"))


def write_rules(rules: DataFrame, path: str) -> None:
    """Write rules as one tab-separated file with a header, replacing earlier output."""
    one = rules.coalesce(1)
    storage.replace(one, one.write.option("sep", "\t").option("header", True)
                    .option("ignoreLeadingWhiteSpace", False)
                    .option("ignoreTrailingWhiteSpace", False), path, fmt="csv")
