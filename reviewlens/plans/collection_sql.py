"""Reference SQL (DuckDB dialect) for the collection jobs.

Each constant states, over tables registered as views under their own
names, what the job of the same name returns. Tests run both and compare
results as multisets. Jobs whose result depends on Unicode normalisation,
approximation or a learned model have no entry here.
"""

# The built-in brand dictionary as a CASE expression, in priority order.
BRAND_CASE = """CASE
  WHEN reference_name IS NULL THEN NULL
  WHEN contains(lower(reference_name), '联想') OR contains(lower(reference_name), 'lenovo') THEN '联想'
  WHEN contains(lower(reference_name), '戴尔') OR contains(lower(reference_name), 'dell') THEN '戴尔'
  WHEN contains(lower(reference_name), '华硕') OR contains(lower(reference_name), 'asus') THEN '华硕'
  WHEN contains(lower(reference_name), '惠普') OR contains(lower(reference_name), 'hp') THEN '惠普'
  WHEN contains(lower(reference_name), '小米') THEN '小米'
  WHEN contains(lower(reference_name), '宏碁') OR contains(lower(reference_name), 'acer') THEN '宏碁'
  WHEN contains(lower(reference_name), '苹果') OR contains(lower(reference_name), 'apple')
       OR contains(lower(reference_name), 'macbook') THEN '苹果'
  WHEN contains(lower(reference_name), '华为') OR contains(lower(reference_name), 'huawei') THEN '华为'
  WHEN contains(lower(reference_name), '三星') OR contains(lower(reference_name), 'samsung') THEN '三星'
  WHEN contains(lower(reference_name), '神舟') OR contains(lower(reference_name), 'hasee') THEN '神舟'
  ELSE '其他' END"""

# UTC day of time_stamp (floor mod), null kept.
DAY = "(time_stamp - (((time_stamp % 86400) + 86400) % 86400))"

DOCS = f"""docs AS (
  SELECT *, {DAY} AS batch_id, {BRAND_CASE} AS brand FROM comment_docs)"""


def rank_sql(partition: str, key: str) -> str:
    over = f"PARTITION BY {partition} " if partition else ""
    return f"CAST(row_number() OVER ({over}ORDER BY cnt DESC, {key} ASC NULLS LAST) AS BIGINT)"


BRAND_CLASSIFY_SQL = f"SELECT _id, {BRAND_CASE} AS brand FROM comment_docs"

DAILY_BRAND_RANKING_SQL = f"""WITH {DOCS},
counts AS (SELECT batch_id, brand, count(*) AS cnt FROM docs GROUP BY ALL)
SELECT batch_id, brand, cnt, {rank_sql('batch_id', 'brand')} AS rnk FROM counts"""

DAILY_PRODUCT_RANKING_SQL = f"""WITH {DOCS},
counts AS (SELECT batch_id, reference_name, count(*) AS cnt FROM docs GROUP BY ALL)
SELECT batch_id, reference_name, cnt, {rank_sql('batch_id', 'reference_name')} AS rnk FROM counts"""

DAILY_PRODUCT_TOP3_SQL = f"SELECT * FROM ({DAILY_PRODUCT_RANKING_SQL}) WHERE rnk <= 3"

DAILY_BRAND_TOP9_SQL = f"SELECT * FROM ({DAILY_BRAND_RANKING_SQL}) WHERE rnk <= 9"

DAILY_COMMENT_ID_COUNTS_SQL = f"""WITH {DOCS}
SELECT batch_id, coalesce(CAST(comment_id AS VARCHAR), 'null') AS comment_id, count(*) AS cnt
FROM docs GROUP BY ALL"""

DAILY_COMMENT_ID_PREVIEW_SQL = f"""SELECT batch_id, rn, comment_id, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY comment_id) AS BIGINT) AS rn
  FROM ({DAILY_COMMENT_ID_COUNTS_SQL})) WHERE rn <= 10"""

RANKING_ROWS_TEXT_SQL = f"""SELECT batch_id, rnk, '(' || coalesce(brand, 'null') || ',' || CAST(cnt AS VARCHAR) || ')' AS line
FROM ({DAILY_BRAND_RANKING_SQL})"""

DAILY_BRAND_SNAPSHOT_SQL = f"""SELECT batch_id,
  string_agg('(' || coalesce(brand, 'null') || ',' || CAST(cnt AS VARCHAR) || ')' || chr(13) || chr(10), '' ORDER BY rnk)
    || chr(13) || chr(10) AS snapshot
FROM ({DAILY_BRAND_RANKING_SQL}) GROUP BY batch_id"""

DAILY_TIMESTAMPS_NEWEST_FIRST_SQL = f"""WITH {DOCS}
SELECT batch_id, time_stamp,
  CAST(row_number() OVER (PARTITION BY batch_id ORDER BY time_stamp DESC) AS BIGINT) AS rnk
FROM docs WHERE time_stamp IS NOT NULL"""

DAILY_BRAND_SHARE_SQL = f"""WITH {DOCS},
counts AS (SELECT batch_id, brand, count(*) AS cnt FROM docs GROUP BY ALL)
SELECT batch_id, brand, cnt, CAST(cnt AS DOUBLE) / sum(cnt) OVER (PARTITION BY batch_id) AS share FROM counts"""

DAILY_BRAND_RANK_CHANGES_SQL = f"""WITH r AS (SELECT * FROM ({DAILY_BRAND_RANKING_SQL}) WHERE batch_id IS NOT NULL)
SELECT a.batch_id, a.brand, a.rnk, b.rnk AS prev_rnk, b.rnk - a.rnk AS change
FROM r a LEFT JOIN r b ON b.batch_id = a.batch_id - 86400 AND b.brand IS NOT DISTINCT FROM a.brand"""

DAILY_BRAND_DISTINCT_COMMENTS_SQL = f"""WITH {DOCS}
SELECT batch_id, brand, count(*) AS docs, count(DISTINCT comment_id) AS comments FROM docs GROUP BY ALL"""

DAILY_BRAND_SCORE_SQL = f"""WITH {DOCS}
SELECT batch_id, brand, count(*) AS docs, count(score) AS scored, CAST(avg(score) AS DOUBLE) AS avg_score
FROM docs GROUP BY ALL"""

DAILY_NEW_TITLES_SQL = f"""WITH {DOCS},
d AS (SELECT * FROM docs WHERE reference_name IS NOT NULL AND time_stamp IS NOT NULL),
f AS (SELECT reference_name, min(batch_id) AS first_day FROM d GROUP BY ALL)
SELECT d.batch_id, count(DISTINCT d.reference_name) AS new_titles, count(*) AS docs
FROM d JOIN f ON d.reference_name = f.reference_name AND d.batch_id = f.first_day
GROUP BY d.batch_id"""

DUPLICATE_COMMENT_IDS_SQL = """SELECT comment_id, count(*) AS n_docs, count(DISTINCT reference_name) AS n_titles,
  min(_id) AS first_id
FROM comment_docs WHERE comment_id IS NOT NULL GROUP BY comment_id HAVING count(*) >= 2"""

COLLECTION_BRAND_TOTALS_SQL = f"""WITH {DOCS},
counts AS (SELECT brand, count(*) AS cnt FROM docs GROUP BY ALL)
SELECT brand, cnt, {rank_sql('', 'brand')} AS rnk FROM counts"""

COLLECTION_PRODUCT_TOP_SQL = f"""WITH counts AS (
  SELECT reference_name, count(*) AS cnt FROM comment_docs WHERE reference_name IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT reference_name, cnt, {rank_sql('', 'reference_name')} AS rnk FROM counts) WHERE rnk <= 100"""

TOP_PRODUCTS_PER_BRAND_SQL = f"""WITH {DOCS},
counts AS (SELECT brand, reference_name, count(*) AS cnt FROM docs WHERE reference_name IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT brand, reference_name, cnt, {rank_sql('brand', 'reference_name')} AS rnk FROM counts)
WHERE rnk <= 3"""

TITLE_BRAND_LOOKUP_SQL = f"""WITH {DOCS}
SELECT reference_name, brand, count(*) AS cnt FROM docs WHERE reference_name IS NOT NULL GROUP BY ALL"""

UNCLASSIFIED_TITLES_SQL = f"""WITH {DOCS},
counts AS (SELECT reference_name, count(*) AS cnt FROM docs WHERE reference_name IS NOT NULL AND brand = '其他'
           GROUP BY ALL)
SELECT reference_name, cnt, {rank_sql('', 'reference_name')} AS rnk FROM counts"""

# Labels a title's aliases hit, in dictionary order.
_LABELS = """list_filter([
  CASE WHEN contains(lower(reference_name), '联想') OR contains(lower(reference_name), 'lenovo') THEN '联想' END,
  CASE WHEN contains(lower(reference_name), '戴尔') OR contains(lower(reference_name), 'dell') THEN '戴尔' END,
  CASE WHEN contains(lower(reference_name), '华硕') OR contains(lower(reference_name), 'asus') THEN '华硕' END,
  CASE WHEN contains(lower(reference_name), '惠普') OR contains(lower(reference_name), 'hp') THEN '惠普' END,
  CASE WHEN contains(lower(reference_name), '小米') THEN '小米' END,
  CASE WHEN contains(lower(reference_name), '宏碁') OR contains(lower(reference_name), 'acer') THEN '宏碁' END,
  CASE WHEN contains(lower(reference_name), '苹果') OR contains(lower(reference_name), 'apple')
       OR contains(lower(reference_name), 'macbook') THEN '苹果' END,
  CASE WHEN contains(lower(reference_name), '华为') OR contains(lower(reference_name), 'huawei') THEN '华为' END,
  CASE WHEN contains(lower(reference_name), '三星') OR contains(lower(reference_name), 'samsung') THEN '三星' END,
  CASE WHEN contains(lower(reference_name), '神舟') OR contains(lower(reference_name), 'hasee') THEN '神舟' END
], lambda x: x IS NOT NULL)"""

MULTI_BRAND_TITLES_SQL = f"""WITH t AS (
  SELECT reference_name, count(*) AS cnt, {_LABELS} AS labels
  FROM comment_docs WHERE reference_name IS NOT NULL GROUP BY reference_name)
SELECT reference_name, labels[1] AS brand, labels, CAST(len(labels) AS INTEGER) AS n_labels, cnt
FROM t WHERE len(labels) >= 2"""

# The caller's dictionary: trimmed, lower-cased aliases; each alias kept for its best label.
_CUSTOM = """a0 AS (
  SELECT DISTINCT lower(regexp_replace(alias, '^\\s+|\\s+$', '', 'g')) AS alias, label_rank, label
  FROM brand_aliases WHERE alias IS NOT NULL),
a AS (
  SELECT alias, label_rank, label FROM (
    SELECT *, row_number() OVER (PARTITION BY alias ORDER BY label_rank, label) AS rn FROM a0 WHERE alias <> '')
  WHERE rn = 1),
hits AS (
  SELECT _id, label FROM (
    SELECT d._id, a.label, row_number() OVER (PARTITION BY d._id ORDER BY a.label_rank, a.label) AS rn
    FROM comment_docs d JOIN a ON contains(lower(d.reference_name), a.alias))
  WHERE rn = 1),
custom AS (
  SELECT d.*, CASE WHEN d.reference_name IS NULL THEN NULL ELSE coalesce(h.label, '其他') END AS brand,
         (d.time_stamp - (((d.time_stamp % 86400) + 86400) % 86400)) AS batch_id
  FROM comment_docs d LEFT JOIN hits h ON h._id = d._id)"""

BRAND_CLASSIFY_CUSTOM_DICTIONARY_SQL = f"WITH {_CUSTOM} SELECT _id, brand FROM custom"

DAILY_BRAND_RANKING_CUSTOM_DICTIONARY_SQL = f"""WITH {_CUSTOM},
counts AS (SELECT batch_id, brand, count(*) AS cnt FROM custom GROUP BY ALL)
SELECT batch_id, brand, cnt, {rank_sql('batch_id', 'brand')} AS rnk FROM counts"""

COLLECTION_SCAN_SQL = "SELECT * FROM comment_docs"

COLLECTION_SORTED_REPLAY_SQL = """SELECT CAST(row_number() OVER (ORDER BY time_stamp ASC NULLS LAST, _id) AS BIGINT) AS pos,
  _id, time_stamp FROM comment_docs"""

DAILY_TRENDING_PRODUCTS_SQL = f"""WITH c AS (
  SELECT {DAY} AS batch_id, reference_name, count(*) AS cnt
  FROM comment_docs WHERE reference_name IS NOT NULL AND time_stamp IS NOT NULL GROUP BY ALL),
r AS (
  SELECT c.batch_id, c.reference_name, c.cnt, CAST(coalesce(sum(p.cnt), 0) AS BIGINT) AS prev_week
  FROM c LEFT JOIN c p ON p.reference_name = c.reference_name AND p.batch_id BETWEEN c.batch_id - 604800 AND c.batch_id - 86400
  GROUP BY ALL)
SELECT *, 7 * cnt - prev_week AS rise,
  CAST(row_number() OVER (PARTITION BY batch_id ORDER BY 7 * cnt - prev_week DESC, reference_name) AS BIGINT) AS rnk
FROM r"""

REFERENCE_SQL = {
    "collection_sorted_replay": COLLECTION_SORTED_REPLAY_SQL,
    "daily_trending_products": DAILY_TRENDING_PRODUCTS_SQL,
    "collection_scan": COLLECTION_SCAN_SQL,
    "brand_classify": BRAND_CLASSIFY_SQL,
    "brand_classify_custom_dictionary": BRAND_CLASSIFY_CUSTOM_DICTIONARY_SQL,
    "daily_brand_ranking": DAILY_BRAND_RANKING_SQL,
    "daily_brand_ranking_custom_dictionary": DAILY_BRAND_RANKING_CUSTOM_DICTIONARY_SQL,
    "daily_brand_ranking_upsert": DAILY_BRAND_RANKING_SQL,
    "daily_product_ranking": DAILY_PRODUCT_RANKING_SQL,
    "daily_product_top3": DAILY_PRODUCT_TOP3_SQL,
    "daily_brand_top9": DAILY_BRAND_TOP9_SQL,
    "daily_comment_id_counts": DAILY_COMMENT_ID_COUNTS_SQL,
    "daily_comment_id_preview": DAILY_COMMENT_ID_PREVIEW_SQL,
    "ranking_rows_text": RANKING_ROWS_TEXT_SQL,
    "daily_brand_snapshot": DAILY_BRAND_SNAPSHOT_SQL,
    "daily_timestamps_newest_first": DAILY_TIMESTAMPS_NEWEST_FIRST_SQL,
    "daily_brand_share": DAILY_BRAND_SHARE_SQL,
    "daily_brand_rank_changes": DAILY_BRAND_RANK_CHANGES_SQL,
    "daily_brand_distinct_comments": DAILY_BRAND_DISTINCT_COMMENTS_SQL,
    "daily_brand_score": DAILY_BRAND_SCORE_SQL,
    "daily_new_titles": DAILY_NEW_TITLES_SQL,
    "duplicate_comment_ids": DUPLICATE_COMMENT_IDS_SQL,
    "collection_brand_totals": COLLECTION_BRAND_TOTALS_SQL,
    "collection_product_top": COLLECTION_PRODUCT_TOP_SQL,
    "top_products_per_brand": TOP_PRODUCTS_PER_BRAND_SQL,
    "title_brand_lookup": TITLE_BRAND_LOOKUP_SQL,
    "unclassified_titles": UNCLASSIFIED_TITLES_SQL,
    "multi_brand_titles": MULTI_BRAND_TITLES_SQL,
}
