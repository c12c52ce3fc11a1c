"""Rule mining over the training split: which answer combinations predict satisfaction.

Each training row becomes a transaction of 'column=value' items: identifiers
and both delays are left out, age is grouped on fixed edges and flight
distance by tertiles, and every other answer (and the label) is an item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.functions.columns import one_row_join
from surveylens.operators import features, rules
from surveylens.plans import tables
from surveylens.plans.preparation import AGE_EDGES, AGE_GROUPS, DISTANCE_GROUPS, LEFT_OUT_OF_RULES
from surveylens.session import job_dir
from surveylens.sources.survey import KEYS, LABEL, SPLIT_SCHEMA, table_path

MIN_SUPPORT = 0.35


def _age_group() -> F.Column:
    x = F.col("age")
    expr = None
    for lo, hi, name in zip(AGE_EDGES[:-1], AGE_EDGES[1:], AGE_GROUPS):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def transactions(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    """``row_index, id, items`` for every stored row of a split; distances are grouped by training tertiles."""
    df = tables.train(spark, folder)
    edges = features.equal_frequency_edges(df, "flight_distance", len(DISTANCE_GROUPS))
    if split == "val":
        # Distances beyond those of the training rows belong to the outer groups.
        df, infinity = tables.val(spark, folder), F.lit(float("inf"))
        edges = edges.select(F.concat(F.array(-infinity), F.slice("__edges", 2, len(DISTANCE_GROUPS) - 1), F.array(infinity)).alias("__edges"))
    df = one_row_join(df, edges)
    values = {}
    for f in SPLIT_SCHEMA.fields:
        if f.name in LEFT_OUT_OF_RULES:
            continue
        if f.name == "age":
            values["age"] = _age_group()
        elif f.name == "flight_distance":
            values["flight_distance"] = features.equal_frequency_labels(
                df, "flight_distance", DISTANCE_GROUPS)
        else:
            values[f.name] = F.col(f.name)
    return rules.to_transactions(df, values, keep=KEYS)


def to_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row as its sorted set of column=value items."""
    return transactions(spark, folder)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Itemsets contained in at least 35% of the training transactions."""
    return rules.frequent_itemsets(transactions(spark, folder), MIN_SUPPORT)


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule with lift at least 1 from the frequent training itemsets."""
    return rules.association_rules(frequent_itemsets(spark, folder), min_lift=1.0)


def target_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules whose consequent holds a satisfaction item, ranked."""
    found = association_rules(spark, folder).where(rules.has_item_of(LABEL))
    ranked = rules.rank_rules(found, F.array_join("antecedents", ", "),
                              F.array_join("consequents", ", "))
    return ranked.select("rank", *[c for c in found.columns])


def satisfaction_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mine, rank and write the rules predicting satisfaction as a tab-separated file.

    The file is written below the shared job folder and read back.
    """
    found = association_rules(spark, folder).where(rules.has_item_of(LABEL))
    shown = found.select(rules.render("antecedents").alias("antecedents"),
                         rules.render("consequents").alias("consequents"),
                         "support", "confidence", "lift")
    ranked = rules.rank_rules(shown, F.col("antecedents"), F.col("consequents")).select(
        "rank", "antecedents", "consequents", "support", "confidence", "lift")
    out = job_dir(spark, "satisfaction_rules", table_path(folder, "survey_train")) + "/rules.tsv"
    rules.write_rules(ranked, out)
    return (spark.read.option("sep", "\t").option("header", True)
            .schema("rank int, antecedents string, consequents string, support double, "
                    "confidence double, lift double").csv(out))


TO_TRANSACTIONS_SQL = """
WITH e AS (SELECT min(flight_distance) AS lo, quantile_cont(flight_distance, 1/3) AS q1,
                  quantile_cont(flight_distance, 2/3) AS q2, max(flight_distance) AS hi
           FROM survey_train)
SELECT row_index, id, list_sort(list_distinct(list_filter([
  'gender=' || gender, 'customer_type=' || customer_type,
  'age=' || CASE WHEN age > 0 AND age <= 18 THEN 'child' WHEN age > 18 AND age <= 65 THEN 'adult'
                 WHEN age > 65 AND age <= 100 THEN 'elderly' END,
  'type_of_travel=' || type_of_travel, 'cabin_class=' || cabin_class,
  'flight_distance=' || CASE WHEN flight_distance >= lo AND flight_distance <= q1 THEN 'low'
                             WHEN flight_distance > q1 AND flight_distance <= q2 THEN 'medium'
                             WHEN flight_distance > q2 AND flight_distance <= hi THEN 'high' END,
""" + ",\n".join(f"  '{c}=' || CAST({c} AS VARCHAR)" for c in [
    "inflight_wifi_service", "departure_arrival_time_convenient", "ease_of_online_booking",
    "gate_location", "food_and_drink", "online_boarding", "seat_comfort",
    "inflight_entertainment", "on_board_service", "leg_room_service", "baggage_handling",
    "checkin_service", "inflight_service", "cleanliness", "satisfaction"]) + """
], lambda x: x IS NOT NULL))) AS items
FROM survey_train, e
"""


_ITEMSETS_CTE = f"""
tx AS ({TO_TRANSACTIONS_SQL}),
nt AS (SELECT count(*) AS n FROM tx),
single AS (SELECT it, count(*) AS c FROM (SELECT unnest(items) AS it FROM tx) GROUP BY it),
freq1 AS (SELECT list(it ORDER BY it) AS f FROM single, nt WHERE c >= {MIN_SUPPORT} * nt.n),
ftx AS (SELECT list_sort(list_intersect(items, freq1.f)) AS items FROM tx, freq1),
subsets AS (SELECT list_filter(items, lambda x, i: (m >> (i - 1)) % 2 = 1) AS s
            FROM ftx, range(1, CAST(pow(2, len(items)) AS BIGINT)) r(m)),
fis AS (SELECT s AS items, len(s) AS size, count(*) AS rows, count(*) / any_value(nt.n) AS support
        FROM subsets, nt GROUP BY s HAVING count(*) >= {MIN_SUPPORT} * any_value(nt.n))"""

FREQUENT_ITEMSETS_SQL = f"WITH {_ITEMSETS_CTE}\nSELECT * FROM fis"

_RULES_CTE = f"""{_ITEMSETS_CTE},
splits AS (SELECT items, rows, support,
             list_filter(items, lambda x, i: (m >> (i - 1)) % 2 = 1) AS a,
             list_filter(items, lambda x, i: (m >> (i - 1)) % 2 = 0) AS c
           FROM fis, range(1, CAST(pow(2, size) AS BIGINT) - 1) r(m) WHERE size >= 2),
rl AS (SELECT sp.a AS antecedents, sp.c AS consequents, fa.support AS antecedent_support,
              fc.support AS consequent_support, sp.support,
              sp.support / fa.support AS confidence,
              sp.support / fa.support / fc.support AS lift,
              sp.support - fa.support * fc.support AS leverage,
              CASE WHEN sp.support / fa.support >= 1 THEN 'Infinity'::DOUBLE
                   ELSE (1 - fc.support) / (1 - sp.support / fa.support) END AS conviction,
              CASE WHEN greatest(sp.support * (1 - fa.support), fa.support * (fc.support - sp.support)) = 0
                   THEN 0.0 ELSE (sp.support - fa.support * fc.support)
                        / greatest(sp.support * (1 - fa.support), fa.support * (fc.support - sp.support))
              END AS zhangs_metric
       FROM splits sp JOIN fis fa ON fa.items = sp.a JOIN fis fc ON fc.items = sp.c, nt
       WHERE CAST(sp.rows AS HUGEINT) * nt.n >= CAST(fa.rows AS HUGEINT) * fc.rows),
tr AS (SELECT * FROM rl WHERE len(list_filter(consequents,
                                              lambda x: split_part(x, '=', 1) = 'satisfaction')) > 0)"""

ASSOCIATION_RULES_SQL = f"WITH {_RULES_CTE}\nSELECT * FROM rl"

TARGET_RULES_SQL = f"""WITH {_RULES_CTE}
SELECT CAST(row_number() OVER (ORDER BY confidence DESC, lift DESC, array_to_string(antecedents, ', '),
                               array_to_string(consequents, ', ')) AS INTEGER) AS rank, *
FROM tr"""

SATISFACTION_RULES_JOB_SQL = f"""WITH {_RULES_CTE},
shown AS (SELECT array_to_string(list_sort(list_transform(antecedents, lambda x:
                   split_part(x, '=', 1) || ' = ' || substr(x, strpos(x, '=') + 1))), ', ') AS antecedents,
                 array_to_string(list_sort(list_transform(consequents, lambda x:
                   split_part(x, '=', 1) || ' = ' || substr(x, strpos(x, '=') + 1))), ', ') AS consequents,
                 support, confidence, lift FROM tr)
SELECT CAST(row_number() OVER (ORDER BY confidence DESC, lift DESC, antecedents, consequents) AS INTEGER)
         AS rank, antecedents, consequents, support, confidence, lift
FROM shown"""


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule that predicts satisfaction as one readable line, best first."""
    rule = F.concat(rules.render("antecedents"), F.lit(" → "), rules.render("consequents"))
    return target_rules(spark, folder).select("rank", rule.alias("rule"), "support", "confidence", "lift")


RULE_REPORT_SQL = f"""WITH ranked AS ({TARGET_RULES_SQL})
SELECT rank, array_to_string(list_sort(list_transform(antecedents, lambda x:
               split_part(x, '=', 1) || ' = ' || substr(x, strpos(x, '=') + 1))), ', ') || ' → ' ||
             array_to_string(list_sort(list_transform(consequents, lambda x:
               split_part(x, '=', 1) || ' = ' || substr(x, strpos(x, '=') + 1))), ', ') AS rule,
       support, confidence, lift FROM ranked"""


def rules_holdout_check(spark: SparkSession, folder: str) -> DataFrame:
    """How the rules that predict satisfaction fare on validation rows."""
    found = association_rules(spark, folder).where(rules.has_item_of(LABEL))
    checked = rules.check_rules(found, transactions(spark, folder, "val"))
    return checked.select("antecedents", "consequents", F.col("confidence").alias("train_confidence"),
                          F.col("lift").alias("train_lift"), F.col("held_rows").alias("val_rows"),
                          F.col("held_confidence").alias("val_confidence"), F.col("held_lift").alias("val_lift"), "holds")


_VAL_TRANSACTIONS_SQL = (TO_TRANSACTIONS_SQL.replace("flight_distance >= lo AND ", "").replace(" AND flight_distance <= hi", "")
                         .replace("FROM survey_train, e", "FROM survey_val, e"))

RULES_HOLDOUT_CHECK_SQL = f"""WITH {_RULES_CTE},
vt AS ({_VAL_TRANSACTIONS_SQL}),
counted AS (SELECT antecedents, consequents, any_value(confidence) AS train_confidence, any_value(lift) AS train_lift,
              count(*) FILTER (WHERE list_has_all(items, antecedents)) AS a,
              count(*) FILTER (WHERE list_has_all(items, consequents)) AS c,
              count(*) FILTER (WHERE list_has_all(items, antecedents) AND list_has_all(items, consequents)) AS ac,
              count(*) AS n
            FROM tr, vt GROUP BY antecedents, consequents)
SELECT antecedents, consequents, train_confidence, train_lift, a AS val_rows,
  CASE WHEN a > 0 THEN ac / a END AS val_confidence, CASE WHEN a > 0 AND c > 0 THEN ac * n / (a * c) END AS val_lift,
  CASE WHEN a > 0 AND c > 0 THEN ac * n >= a * c END AS holds
FROM counted"""
