"""Reference SQL (DuckDB dialect) for the label jobs, over the tables as views."""

from reviewlens.plans.collection_sql import BRAND_CASE

DICTIONARY_ACCURACY_SQL = f"""WITH cases AS (
  SELECT brand AS actual, {BRAND_CASE} AS predicted FROM title_labels),
roles AS (
  SELECT actual AS brand, 1 AS a, 0 AS p, CAST(actual = predicted AS INTEGER) AS c FROM cases
  UNION ALL
  SELECT predicted AS brand, 0 AS a, 1 AS p, 0 AS c FROM cases),
agg AS (
  SELECT brand, CAST(sum(a) AS BIGINT) AS n_actual, CAST(sum(p) AS BIGINT) AS n_predicted,
         CAST(sum(c) AS BIGINT) AS n_correct
  FROM roles GROUP BY brand)
SELECT brand, n_actual, n_predicted, n_correct,
  CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision,
  CASE WHEN n_actual > 0 THEN n_correct / n_actual END AS recall
FROM agg"""

LABEL_CONFLICTS_SQL = """WITH per AS (
  SELECT reference_name, brand, count(*) AS n FROM title_labels GROUP BY ALL)
SELECT reference_name, CAST(sum(n) AS BIGINT) AS n_rows, list_sort(list(brand)) AS labels,
  arg_min(brand, (-n, brand)) AS top_label
FROM per GROUP BY reference_name HAVING count(*) >= 2"""

# Every candidate is tried on every case.
ALIAS_SUGGESTIONS_SQL = f"""WITH t AS (
  SELECT lower(reference_name) AS low, brand AS actual, {BRAND_CASE} AS now,
    ['联想', '戴尔', '华硕', '惠普', '小米', '宏碁', '苹果', '华为', '三星', '神舟', '其他'] AS places
  FROM title_labels),
candidates AS (
  SELECT DISTINCT unnest(regexp_split_to_array(low, '[\\s\\x{{3000}}]+')) AS alias, actual AS brand
  FROM t WHERE actual <> now AND actual <> '其他'),
tried AS (
  SELECT alias, brand, actual, now,
    CASE WHEN contains(low, alias) AND list_position(places, brand) < list_position(places, now) THEN brand ELSE now END AS "then"
  FROM candidates, t WHERE alias <> '')
SELECT alias, brand, count(*) FILTER (actual <> now AND actual = "then") AS fixed_cases,
  count(*) FILTER (actual = now AND actual <> "then") AS broken_cases
FROM tried GROUP BY ALL HAVING count(*) FILTER (actual <> now AND actual = "then") > 0"""

REFERENCE_SQL = {
    "alias_suggestions": ALIAS_SUGGESTIONS_SQL,
    "dictionary_accuracy": DICTIONARY_ACCURACY_SQL,
    "label_conflicts": LABEL_CONFLICTS_SQL,
}
