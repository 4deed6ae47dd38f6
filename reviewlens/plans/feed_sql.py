"""Reference SQL (DuckDB dialect) for the feed jobs, batch and streaming.

``FEED_RECORDS`` decodes every received line the way the jobs do: a line is
good when it parses to one JSON object (field names quoted or not); ids and
titles keep their text, numbers their literal, and wrapped values are
unwrapped; a timestamp is an integer, a digit string or a wrapped integer.
Streaming jobs are stated here as the batch query over all arrival seconds
that their published tables must equal.
"""

from reviewlens.plans.collection_sql import BRAND_CASE, rank_sql

FEED_RECORDS = r"""f AS (
  SELECT recv_seq, received_at, feed_file, line,
         epoch_us(received_at) // 1000000 AS second,
         CASE WHEN json_valid(line) THEN line
              ELSE regexp_replace(line, '([{,]\s*)([A-Za-z_$][A-Za-z0-9_$]*)(\s*:)', '\1"\2"\3', 'g') END AS j
  FROM comment_feed),
g AS (
  SELECT *, CASE WHEN coalesce(json_valid(j), false) THEN json_type(j) = 'OBJECT' ELSE false END AS good
  FROM f),
v AS (
  SELECT *, CASE WHEN good THEN json_extract(j, '$.comment_id') END AS cid,
         CASE WHEN good THEN json_extract(j, '$.reference_name') END AS rn,
         CASE WHEN good THEN json_extract(j, '$.time_stamp') END AS ts
  FROM g),
lines AS (
  SELECT recv_seq, received_at, feed_file, line, second, good,
    CASE WHEN NOT good THEN NULL
         WHEN json_type(cid) = 'VARCHAR' THEN json_extract_string(cid, '$')
         WHEN json_type(cid) = 'OBJECT' THEN coalesce(json_extract_string(cid, '$."$numberLong"'),
                                                     json_extract_string(cid, '$."$oid"'), CAST(cid AS VARCHAR))
         WHEN json_type(cid) = 'NULL' THEN NULL
         ELSE CAST(cid AS VARCHAR) END AS comment_id,
    CASE WHEN NOT good THEN NULL
         WHEN json_type(rn) = 'VARCHAR' THEN json_extract_string(rn, '$')
         WHEN json_type(rn) = 'NULL' THEN NULL
         ELSE CAST(rn AS VARCHAR) END AS reference_name,
    CASE WHEN NOT good THEN NULL
         WHEN json_type(ts) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(CAST(ts AS VARCHAR) AS BIGINT)
         WHEN json_type(ts) = 'VARCHAR' AND regexp_full_match(json_extract_string(ts, '$'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(ts, '$') AS BIGINT)
         WHEN json_type(ts) = 'OBJECT'
              AND regexp_full_match(coalesce(json_extract_string(ts, '$."$numberLong"'), ''), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(ts, '$."$numberLong"') AS BIGINT)
         ELSE NULL END AS time_stamp
  FROM v),
recs AS (SELECT *, """ + BRAND_CASE + """ AS brand FROM lines WHERE good)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join((FEED_RECORDS,) + ctes) + "\n"


def _ranking(source: str, batch: str, key: str) -> str:
    return (f"SELECT batch_id, {key}, cnt, {rank_sql('batch_id', key)} AS rnk FROM ("
            f"SELECT {batch} AS batch_id, {key}, count(*) AS cnt FROM {source} GROUP BY ALL)")


FEED_DECODE_SQL = _with() + """SELECT recv_seq, received_at, comment_id, reference_name, time_stamp FROM recs"""

FEED_BAD_LINES_SQL = _with() + """SELECT recv_seq, received_at, feed_file, line FROM lines WHERE NOT good"""

FEED_VALIDATION_REPORT_SQL = _with() + r"""SELECT count(*) AS total_lines,
  count(*) FILTER (WHERE good) AS good_lines,
  count(*) FILTER (WHERE NOT good) AS bad_lines,
  count(*) FILTER (WHERE NOT good AND regexp_full_match(line, '\s*')) AS blank_lines,
  min(recv_seq) FILTER (WHERE NOT good) AS first_bad_seq,
  count(*) FILTER (WHERE good AND reference_name IS NULL) AS missing_title,
  count(*) FILTER (WHERE good AND time_stamp IS NULL) AS missing_time
FROM lines"""

FEED_RESENT_LINES_SQL = r"""SELECT line, count(*) AS n, min(recv_seq) AS first_seq, max(recv_seq) AS last_seq,
  min(received_at) AS first_at, max(received_at) AS last_at
FROM comment_feed WHERE NOT regexp_full_match(line, '\s*') GROUP BY line HAVING count(*) >= 2"""

CONFLICTING_COMMENT_IDS_SQL = _with() + """SELECT comment_id, count(DISTINCT reference_name) AS n_titles,
  count(*) AS n_lines
FROM recs WHERE comment_id IS NOT NULL AND reference_name IS NOT NULL
GROUP BY comment_id HAVING count(DISTINCT reference_name) >= 2"""

_LATE = """late AS (
  SELECT * FROM (
    SELECT recv_seq, second, time_stamp,
      max(time_stamp) OVER (ORDER BY recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM recs WHERE time_stamp IS NOT NULL)
  WHERE time_stamp < prior_max)"""

OUT_OF_ORDER_COMMENTS_SQL = _with(_LATE) + """SELECT recv_seq, time_stamp, prior_max, prior_max - time_stamp AS lag
FROM late"""

# Times in milliseconds count as such.
_SECONDS = """timed AS (
  SELECT * REPLACE (CASE WHEN time_stamp >= 100000000000 THEN time_stamp // 1000 ELSE time_stamp END AS time_stamp) FROM recs)"""

STREAM_LATE_LINES_PER_SECOND_SQL = _with(_SECONDS, _LATE.replace("FROM recs", "FROM timed")) + """SELECT second AS batch_id, count(*) AS late_lines,
  max(prior_max - time_stamp) AS max_lag
FROM late GROUP BY second"""

STREAM_COMMENT_IDS_ACROSS_BATCHES_SQL = _with() + """SELECT coalesce(comment_id, 'null') AS comment_id,
  count(DISTINCT second) AS n_batches, count(*) AS n_lines, min(second) AS first_batch, max(second) AS last_batch
FROM recs GROUP BY 1 HAVING count(DISTINCT second) >= 2"""

STREAM_BRAND_RANKING_SQL = _with() + _ranking("recs", "second", "brand")

STREAM_BRAND_TOP9_SQL = f"SELECT * FROM ({STREAM_BRAND_RANKING_SQL}) WHERE rnk <= 9"

STREAM_BRAND_SNAPSHOT_SQL = _with(f"r AS ({_ranking('recs', 'second', 'brand')})") + """SELECT s.second AS batch_id,
  coalesce(string_agg('(' || coalesce(r.brand, 'null') || ',' || CAST(r.cnt AS VARCHAR) || ')' || chr(13) || chr(10),
                      '' ORDER BY r.rnk), '') || chr(13) || chr(10) AS snapshot
FROM (SELECT DISTINCT second FROM lines) s LEFT JOIN r ON r.batch_id = s.second
GROUP BY s.second"""

STREAM_BRAND_RANKING_PER_MINUTE_SQL = _with() + _ranking("recs", "second - second % 60", "brand")

STREAM_BRAND_RANKING_SLIDING_SQL = _with(
    "w AS (SELECT unnest(range(second - 9, second + 1)) AS start, brand FROM recs)") + _ranking("w", "start", "brand")

STREAM_BRAND_RUNNING_TOTALS_SQL = _with(
    "per AS (SELECT second, brand, count(*) AS n FROM recs GROUP BY ALL)",
    "brands AS (SELECT DISTINCT brand FROM recs)",
    "seconds AS (SELECT DISTINCT second FROM lines)",
    """grid AS (
  SELECT s.second, b.brand, coalesce(p.n, 0) AS n
  FROM seconds s CROSS JOIN brands b
  LEFT JOIN per p ON p.second = s.second AND p.brand IS NOT DISTINCT FROM b.brand)""",
    """totals AS (
  SELECT second AS batch_id, brand,
    CAST(sum(n) OVER (PARTITION BY brand ORDER BY second ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cnt
  FROM grid)""") + f"""SELECT batch_id, brand, cnt, {rank_sql('batch_id', 'brand')} AS rnk FROM totals WHERE cnt > 0"""

STREAM_BRAND_LEADER_CHANGES_SQL = _with(
    f"r AS ({_ranking('recs', 'second', 'brand')})",
    """leaders AS (
  SELECT batch_id, brand AS leader, lag(brand) OVER (ORDER BY batch_id) AS previous_leader,
         row_number() OVER (ORDER BY batch_id) AS k
  FROM r WHERE rnk = 1)""") + """SELECT batch_id, leader, previous_leader FROM leaders
WHERE k = 1 OR leader IS DISTINCT FROM previous_leader"""

STREAM_PRODUCT_RANKING_SQL = _with() + _ranking("recs", "second", "reference_name")

STREAM_PRODUCT_TOP3_SQL = f"SELECT * FROM ({STREAM_PRODUCT_RANKING_SQL}) WHERE rnk <= 3"

STREAM_PRODUCT_RANKING_MINUTE_TOP3_SQL = (
    f"SELECT * FROM ({_with() + _ranking('recs', 'second - second % 60', 'reference_name')}) WHERE rnk <= 3")

STREAM_COMMENT_ID_COUNTS_SQL = _with() + """SELECT second AS batch_id, coalesce(comment_id, 'null') AS comment_id,
  count(*) AS cnt FROM recs GROUP BY ALL"""

STREAM_COMMENT_ID_PREVIEW_SQL = f"""SELECT batch_id, rn, comment_id, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY comment_id) AS BIGINT) AS rn
  FROM ({STREAM_COMMENT_ID_COUNTS_SQL})) WHERE rn <= 10"""

STREAM_TIMESTAMPS_NEWEST_FIRST_SQL = _with() + """SELECT second AS batch_id, time_stamp,
  CAST(row_number() OVER (PARTITION BY second ORDER BY time_stamp DESC NULLS LAST) AS BIGINT) AS rnk
FROM recs"""

STREAM_BATCH_SIZES_SQL = _with() + """SELECT second AS batch_id, count(*) AS lines,
  count(*) FILTER (WHERE good) AS good_lines, count(*) FILTER (WHERE NOT good) AS bad_lines
FROM lines GROUP BY second"""

STREAM_FIRST_SEEN_TITLES_SQL = _with() + """SELECT reference_name, min(recv_seq) AS first_seq,
  arg_min(second, recv_seq) AS first_batch, count(*) AS lines
FROM recs WHERE reference_name IS NOT NULL GROUP BY reference_name"""

STREAM_FEED_INGEST_SQL = _with() + """SELECT recv_seq, received_at, feed_file, comment_id, reference_name, time_stamp
FROM recs"""

_FILES = "files AS (SELECT feed_file, CAST(row_number() OVER (ORDER BY feed_file) - 1 AS BIGINT) AS pos FROM (SELECT DISTINCT feed_file FROM comment_feed))"

FILE_STREAM_BRAND_RANKING_SQL = _with(_FILES, "fr AS (SELECT recs.*, files.pos FROM recs JOIN files USING (feed_file))") + \
    _ranking("fr", "pos", "brand")

FILE_STREAM_COMMENT_ID_COUNTS_SQL = _with(_FILES) + """SELECT files.pos AS batch_id,
  coalesce(comment_id, 'null') AS comment_id, count(*) AS cnt
FROM recs JOIN files USING (feed_file) GROUP BY ALL"""

_INT_FIELD = """CASE WHEN json_type({v}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(CAST({v} AS VARCHAR) AS BIGINT)
         WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match(json_extract_string({v}, '$'), '[0-9]+')
              THEN TRY_CAST(json_extract_string({v}, '$') AS BIGINT)
         WHEN json_type({v}) = 'OBJECT'
              AND regexp_full_match(coalesce(json_extract_string({v}, '$."$numberLong"'), ''), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string({v}, '$."$numberLong"') AS BIGINT)
         END"""

_STRING_FIELD = "CASE WHEN json_type({v}) = 'VARCHAR' THEN json_extract_string({v}, '$') END"

FEED_DECODE_FULL_SQL = _with("""d AS (
  SELECT r.recv_seq, r.comment_id, r.reference_name, r.time_stamp,
         json_extract(l.j, '$._id') AS id_v, json_extract(l.j, '$.reference_id') AS rid_v,
         json_extract(l.j, '$.content') AS content_v, json_extract(l.j, '$.score') AS score_v,
         json_extract(l.j, '$.nickname') AS nick_v, json_extract(l.j, '$.images') AS images_v,
         json_extract(l.j, '$.product_attrs') AS attrs_v
  FROM recs r JOIN v l USING (recv_seq))""") + f"""SELECT recv_seq,
  CASE WHEN json_type(id_v) = 'VARCHAR' THEN json_extract_string(id_v, '$')
       WHEN json_type(id_v) = 'OBJECT' THEN coalesce(json_extract_string(id_v, '$."$oid"'), CAST(id_v AS VARCHAR))
       END AS _id,
  comment_id,
  {_INT_FIELD.format(v='rid_v')} AS reference_id,
  reference_name, time_stamp,
  {_STRING_FIELD.format(v='content_v')} AS content,
  TRY_CAST({_INT_FIELD.format(v='score_v')} AS INTEGER) AS score,
  {_STRING_FIELD.format(v='nick_v')} AS nickname,
  CASE WHEN json_type(images_v) = 'ARRAY' THEN json_extract_string(images_v, '$[*]') END AS images,
  CASE WHEN json_type(attrs_v) = 'OBJECT' THEN struct_pack(
       color := {_STRING_FIELD.format(v="json_extract(attrs_v, '$.color')")},
       spec := {_STRING_FIELD.format(v="json_extract(attrs_v, '$.spec')")}) END AS product_attrs
FROM d"""

# The caller's dictionary: trimmed, lower-cased aliases, each kept for its best label.
_CUSTOM_ALIASES = r"""a0 AS (
  SELECT DISTINCT lower(regexp_replace(alias, '^\s+|\s+$', '', 'g')) AS alias, label_rank, label
  FROM brand_aliases WHERE alias IS NOT NULL),
a AS (
  SELECT alias, label_rank, label FROM (
    SELECT *, row_number() OVER (PARTITION BY alias ORDER BY label_rank, label) AS rn FROM a0 WHERE alias <> '')
  WHERE rn = 1),
hits AS (
  SELECT recv_seq, label FROM (
    SELECT r.recv_seq, a.label, row_number() OVER (PARTITION BY r.recv_seq ORDER BY a.label_rank, a.label) AS rn
    FROM recs r JOIN a ON contains(lower(r.reference_name), a.alias))
  WHERE rn = 1),
custom AS (
  SELECT r.second, CASE WHEN r.reference_name IS NULL THEN NULL ELSE coalesce(h.label, '其他') END AS brand
  FROM recs r LEFT JOIN hits h USING (recv_seq))"""

STREAM_BRAND_RANKING_CUSTOM_DICTIONARY_SQL = _with(_CUSTOM_ALIASES) + _ranking("custom", "second", "brand")

FEED_COLLECTION_RECONCILIATION_SQL = _with(r"""ids AS (
  SELECT TRY_CAST(regexp_replace(comment_id, '\..*$', '') AS BIGINT) AS comment_id, 'collection' AS missing_from
  FROM recs WHERE regexp_full_match(comment_id, '-?[0-9]+(\.0*)?')
  UNION ALL SELECT comment_id, 'feed' FROM feed_collection)""") + """SELECT comment_id, min(missing_from) AS missing_from, count(*) AS n
FROM ids WHERE comment_id IS NOT NULL GROUP BY comment_id HAVING count(DISTINCT missing_from) = 1"""

LIVE_BRAND_MESSAGES_SQL = _with(f"r AS ({_ranking('recs', 'second', 'brand')})", """m AS (
  SELECT batch_id, rnk, '(' || coalesce(brand, 'null') || ',' || CAST(cnt AS VARCHAR) || ')' || chr(13) || chr(10) AS message FROM r
  UNION ALL SELECT DISTINCT second, NULL, chr(13) || chr(10) FROM lines)""") + """SELECT
  CAST(row_number() OVER (ORDER BY batch_id, rnk NULLS LAST) AS BIGINT) AS message_no, batch_id, message FROM m"""

REFERENCE_SQL = {
    "feed_collection_reconciliation": FEED_COLLECTION_RECONCILIATION_SQL,
    "live_brand_messages": LIVE_BRAND_MESSAGES_SQL,
    "feed_decode": FEED_DECODE_SQL,
    "feed_decode_full": FEED_DECODE_FULL_SQL,
    "stream_brand_ranking_custom_dictionary": STREAM_BRAND_RANKING_CUSTOM_DICTIONARY_SQL,
    "feed_bad_lines": FEED_BAD_LINES_SQL,
    "feed_validation_report": FEED_VALIDATION_REPORT_SQL,
    "feed_resent_lines": FEED_RESENT_LINES_SQL,
    "conflicting_comment_ids": CONFLICTING_COMMENT_IDS_SQL,
    "out_of_order_comments": OUT_OF_ORDER_COMMENTS_SQL,
    "stream_late_lines_per_second": STREAM_LATE_LINES_PER_SECOND_SQL,
    "stream_comment_ids_across_batches": STREAM_COMMENT_IDS_ACROSS_BATCHES_SQL,
    "stream_brand_ranking": STREAM_BRAND_RANKING_SQL,
    "stream_fanout_sinks": STREAM_BRAND_RANKING_SQL,
    "stream_brand_top9": STREAM_BRAND_TOP9_SQL,
    "stream_brand_snapshot": STREAM_BRAND_SNAPSHOT_SQL,
    "stream_brand_ranking_per_minute": STREAM_BRAND_RANKING_PER_MINUTE_SQL,
    "stream_brand_ranking_sliding": STREAM_BRAND_RANKING_SLIDING_SQL,
    "stream_brand_running_totals": STREAM_BRAND_RUNNING_TOTALS_SQL,
    "stream_brand_leader_changes": STREAM_BRAND_LEADER_CHANGES_SQL,
    "stream_product_ranking": STREAM_PRODUCT_RANKING_SQL,
    "stream_product_top3": STREAM_PRODUCT_TOP3_SQL,
    "stream_product_ranking_minute_top3": STREAM_PRODUCT_RANKING_MINUTE_TOP3_SQL,
    "stream_comment_id_counts": STREAM_COMMENT_ID_COUNTS_SQL,
    "stream_comment_id_preview": STREAM_COMMENT_ID_PREVIEW_SQL,
    "stream_timestamps_newest_first": STREAM_TIMESTAMPS_NEWEST_FIRST_SQL,
    "stream_batch_sizes": STREAM_BATCH_SIZES_SQL,
    "stream_first_seen_titles": STREAM_FIRST_SEEN_TITLES_SQL,
}
