"""Quality rules learned from labelled documents: an ordered list of threshold conditions.

Sequential covering: a rule starts empty and gains, one at a time, the
condition that best separates bad documents from good ones among those it
still matches.  It is then pruned on documents that it has not seen, and the
documents it covers are set aside before the next rule is grown.  Every step
is one grouped count over binned statistics.  The finished list is a Spark
CASE expression that anyone can read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm.text import WHITE_SPACE, read, words
from surveylens.session import stored

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: What the rules may test, each from the counts of one text.
MEASURES = {
    "symbols_per_word": "n_symbols / nullif(n_words, 0)",
    "marks_per_word": "n_marks / nullif(n_words, 0)",
    "capitals_per_char": "n_capitals / nullif(word_chars, 0)",
    "chars_per_word": "word_chars / nullif(n_words, 0)",
    "repeated_words": "n_repeat_words / nullif(n_words, 0)",
    "repeated_lines": "n_dup_lines / nullif(n_words, 0)",
    "digits_per_char": "n_digits / nullif(word_chars, 0)",
}


def _repeat_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the hash of the window at each word."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(sorted_: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(sorted_, i)["h"] == F.get(sorted_, j)["h"], F.lit(False))
        twice = F.filter(sorted_, lambda _, i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    return once(once(placed, starts), covered)


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of each whole text, in place of the text.

    n_words; word_chars: code points in words; n_symbols: characters of ``#*$%&|<>``; n_dup_lines:
    lines with a word that equal an earlier line; n_repeat_words: words in five-word windows found
    twice or more in the text; n_marks, n_capitals, n_digits.  All are 0 for a null text.  Store the
    result before filtering on it: a filter would move below the counts and repeat their work.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    count = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = docs.select(
        *[c for c in docs.columns if c not in {"text", *COUNTS}],
        F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("_words"), lines.alias("_lines"),
        without(WHITE_SPACE).alias("word_chars"), (F.length(text) - without(SYMBOLS)).alias("n_symbols"),
        (F.length(text) - without("!?")).alias("n_marks"), (F.length(text) - without("0123456789")).alias("n_digits"),
        count(r"\p{Lu}+").alias("n_capitals"))
    starts = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(0), F.size("_words") - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    windowed = hashed.select(
        "*", F.size("_words").alias("n_words"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])).alias("_windows"))
    twice = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = windowed.withColumn("n_repeat_words", F.when(twice, _repeat_words(F.col("_windows"))).otherwise(0))
    return counted.select(*[c for c in counted.columns if c[0] != "_" and c not in COUNTS],
                          *[F.col(c).cast("long").alias(c) for c in COUNTS])


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_digits")


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    bound: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return (value >= self.bound) if self.above else (value < self.bound)

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<'} {self.bound:.6g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & F.coalesce(condition.column(), F.lit(False))
    return out


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, bins: int = 64,
                least_precision: float = 0.9, least_share: float = 0.002) -> list[Rule]:
    """Rules that find bad documents, from rows of ``COUNTS`` and ``good`` (boolean).

    ``bins`` quantiles of each measure over the bad documents and as many over the good ones are
    the bounds a condition may use.  A third of the rows, by hash, is kept from growing and prunes.
    Learning ends when a rule finds bad documents with less than ``least_precision`` on that third,
    or fewer than ``least_share`` of all bad ones.  No bad or no good row gives no rules.
    """
    part = F.pmod(F.xxhash64(*COUNTS), F.lit(3)) == 0
    rows = stored(labelled.select(*COUNTS, F.col("good").alias("good"), part.alias("held")))
    values = {m: F.expr(e) for m, e in MEASURES.items()}
    steps = [i / bins for i in range(bins + 1)]
    quantiles = rows.groupBy("good").agg(*[F.percentile_approx(v, steps, 10_000).alias(m) for m, v in values.items()]).collect()
    if len(quantiles) < 2:
        return []
    bounds = {m: sorted({q for row in quantiles for q in row[m] or ()}) for m in MEASURES}
    # Equal rows of bins count together, so that each later step reads counts instead of documents.
    def place(measure: str) -> Column:
        return F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds[measure]]), lambda b: b <= values[measure]))

    binned = stored(rows.groupBy("good", "held", *[place(m).alias(m) for m in MEASURES]).agg(F.count("*").alias("n")))

    def inside(rule: Rule) -> Column:
        out = F.lit(True)
        for c in rule:
            place = bounds[c.measure].index(c.bound) + 1
            out = out & ((F.col(c.measure) >= place) if c.above else (F.col(c.measure) < place))
        return out

    def counts(rule: Rule, left: DataFrame) -> list[tuple[Condition, float, float]]:
        """Bad and good documents for each condition that may be added."""
        long = left.filter(~F.col("held") & inside(rule)).unpivot(["good", "n"], list(MEASURES), "measure", "bin")
        table: dict[str, dict[int, list[int]]] = {m: {} for m in MEASURES}
        for r in long.groupBy("measure", "bin", "good").agg(F.sum("n").alias("n")).collect():
            table[r["measure"]].setdefault(r["bin"], [0, 0])[r["good"]] += r["n"]
        out = []
        for m, at in table.items():
            bad, good = (sum(v[k] for v in at.values()) for k in (0, 1))
            below = [0, 0]
            for place, bound in enumerate(bounds[m], 1):
                below = [b + x for b, x in zip(below, at.get(place - 1, (0, 0)), strict=True)]
                out.append((Condition(m, False, bound), below[0], below[1]))
                out.append((Condition(m, True, bound), bad - below[0], good - below[1]))
        return out

    def held(rule: Rule, left: DataFrame) -> tuple[int, int]:
        r = left.filter(F.col("held") & inside(rule)).agg(
            F.sum(F.when(~F.col("good"), F.col("n"))), F.sum(F.when(F.col("good"), F.col("n")))).first()
        return r[0] or 0, r[1] or 0

    left, rules = binned, []
    all_bad = held((), left)[0]
    while len(rules) < most_rules:
        rule: Rule = ()
        bad, good = (left.filter(~F.col("held") & (F.col("good") == g)).agg(F.sum("n")).first()[0] or 0 for g in (False, True))
        while bad and good and len(rule) < most_conditions:
            # Gain in bits: how much surer each bad document that stays is known to be bad.
            gain = lambda b, g: b * (math.log2((b + 0.01) / (b + g + 1)) - math.log2(bad / (bad + good))) if b else 0.0
            best = max(counts(rule, left), key=lambda x: (gain(x[1], x[2]), str(x[0])))
            if gain(best[1], best[2]) <= 0:
                break
            rule, bad, good = (*rule, best[0]), best[1], best[2]
        if not rule:
            break
        worth = lambda r: (lambda b, g: ((b - g) / (b + g) if b + g else -1.0, -len(r)))(*held(r, left))
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        caught, wrong = held(rule, left)
        if caught < max(1, least_share * all_bad) or caught < least_precision * (caught + wrong):
            break
        rules.append(rule)
        left = left.filter(~inside(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The first rule that a document meets, as text; null if it meets none."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(matches(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def filter_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, base checks and the learned verdict for every document.

    A document fails the base checks with under ten words, or with over a fifth of its words in
    repeated windows.  The rules are learned on labelled documents that pass them.  ``labels`` has
    (doc_id, quality), 0 for bad; null labels don't count.  ``broken_rule`` names the rule that
    turned a document down.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = stored(text_counts(docs.drop("base_failed", "kept", "broken_rule")).withColumn("base_failed", failed))
    labelled = (counted.filter(~F.col("base_failed"))
                .join(labels.filter("quality is not null").select("doc_id", (F.col("quality") > 0).alias("good")), "doc_id"))
    judged = counted.withColumn("broken_rule", verdict(learn_rules(labelled)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or drop each document by rules learned from the labelled ones."""
    return filter_quality(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
