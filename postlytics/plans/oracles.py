"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each constant is an independent statement of a query's rules over the raw
tables (registered as views under their table names); the tests compare the
Spark jobs with them.  Regular expressions spell out ASCII white space, so
both engines read them the same way.
"""

from __future__ import annotations

from postlytics.functions.geo import REGIONS

# Accepted posts of the message table, first accepted message per id.
_POSTS = r"""
msgs AS (
  SELECT DISTINCT topic, part_no, msg_offset, msg_ts, payload FROM messages
), valid AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM msgs
), typed AS (
  SELECT *, json_extract_string(doc, '$.id_str') AS id, json_type(doc, '$.text') AS text_type,
         json_extract_string(doc, '$.user.id_str') AS user_id
  FROM valid WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
), accepted AS (
  SELECT * FROM typed
  WHERE coalesce(length(id), 0) > 0 AND text_type = 'VARCHAR' AND coalesce(length(user_id), 0) > 0
), posts AS (
  SELECT id, msg_ts, part_no, msg_offset, user_id,
         json_extract_string(doc, '$.text') AS text,
         json_extract_string(doc, '$.lang') AS lang,
         json_extract_string(doc, '$.in_reply_to_status_id_str') AS reply_to_id,
         json_extract_string(doc, '$.user.screen_name') AS screen_name,
         json_extract_string(doc, '$.user.location') AS user_location,
         TRY_CAST(json_extract_string(doc, '$.user.followers_count') AS BIGINT) AS followers_count,
         json_type(doc, '$.retweeted_status') = 'OBJECT' AS is_rt,
         CASE WHEN json_type(doc, '$.retweeted_status') = 'OBJECT'
              THEN TRY_CAST(json_extract_string(doc, '$.retweeted_status.retweet_count') AS BIGINT) ELSE 0 END
              AS retweet_count,
         CASE WHEN json_type(doc, '$.retweeted_status') = 'OBJECT'
              THEN TRY_CAST(json_extract_string(doc, '$.retweeted_status.favorite_count') AS BIGINT) ELSE 0 END
              AS favorite_count
  FROM accepted
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_ts, part_no, msg_offset) = 1
)"""

# Lexicon sentiment of every post: sentences, words with negation, clamps.
_SENTIMENT = r"""
sl AS (
  SELECT id, list_filter(regexp_extract_all(text, '[^.!?\n]+'), lambda x: regexp_matches(x, '[^ \t\n\x0B\f\r]')) AS ss
  FROM posts
), s AS (
  SELECT id, unnest(range(len(ss))) AS pos, ss FROM sl
), s2 AS (
  SELECT id, pos, ss[pos + 1] AS sentence FROM s
), w AS (
  SELECT id, pos, regexp_extract_all(lower(sentence), '[a-z'']+') AS ws FROM s2
), w2 AS (
  SELECT id, pos, ws, unnest(range(len(ws))) AS i FROM w
), w3 AS (
  SELECT id, pos, ws[i + 1] AS word, CASE WHEN i > 0 THEN ws[i] END AS prev FROM w2
), sc AS (
  SELECT w3.id, w3.pos,
         sum(CASE WHEN prev IN ('not', 'no', 'never') THEN -coalesce(l.weight, 0) ELSE coalesce(l.weight, 0) END)
           AS total
  FROM w3 LEFT JOIN lexicon l ON l.word = w3.word GROUP BY ALL
), lab AS (
  SELECT s2.id, s2.pos, s2.sentence, greatest(-2, least(2, coalesce(sc.total, 0)))::INT AS label
  FROM s2 LEFT JOIN sc USING (id, pos)
), ps AS (
  SELECT p.id, greatest(-2, least(2, coalesce(sum(lab.label), 0)))::INT AS sentiment
  FROM posts p LEFT JOIN lab USING (id) GROUP BY p.id
)"""

_GAZETTEER_ROWS = ",\n    ".join(f"('{name}', '{code}')" for name, code in REGIONS)

# Region of every post: whole string, then tokens from the left; else USA.
_LOCATION = f"""
gaz_names AS (
  SELECT * FROM (VALUES
    {_GAZETTEER_ROWS}) AS g(k, code)
), gaz AS (
  SELECT k, code FROM gaz_names UNION ALL SELECT lower(code), code FROM gaz_names
), cand AS (
  SELECT id, list_concat([lower(user_location)], regexp_split_to_array(lower(user_location), '[, ]')) AS c
  FROM posts WHERE user_location IS NOT NULL
), cand2 AS (
  SELECT id, unnest(range(len(c))) AS i, c FROM cand
), hit AS (
  SELECT cand2.id, min(i) AS first_i FROM cand2 JOIN gaz ON gaz.k = cand2.c[i + 1] GROUP BY cand2.id
), loc AS (
  SELECT p.id, p.user_location, coalesce(gz.code, 'USA') AS location
  FROM posts p LEFT JOIN hit ON hit.id = p.id
  LEFT JOIN cand2 ON cand2.id = hit.id AND cand2.i = hit.first_i
  LEFT JOIN gaz gz ON gz.k = cand2.c[hit.first_i + 1]
)"""

POSTS_PER_USER_SQL = f"""WITH {_POSTS}
SELECT screen_name, count(*) AS n_posts FROM posts GROUP BY screen_name"""

REPLY_EDGES_SQL = f"""WITH {_POSTS}
SELECT id, reply_to_id FROM posts WHERE reply_to_id IS NOT NULL"""

RETWEET_COUNTS_SQL = f"""WITH {_POSTS}
SELECT id, retweet_count FROM posts"""

POST_SCORES_SQL = f"""WITH {_POSTS}
SELECT id, retweet_count::DOUBLE / NULLIF(followers_count, 0) AS virality,
       favorite_count::DOUBLE / NULLIF(followers_count, 0) AS popularity
FROM posts"""

POST_SENTIMENT_SQL = f"""WITH {_POSTS}, {_SENTIMENT}
SELECT id, sentiment FROM ps"""

SENTENCE_SENTIMENT_SQL = f"""WITH {_POSTS}, {_SENTIMENT}
SELECT id, pos::INT AS pos, sentence, label FROM lab"""

RESOLVE_LOCATION_SQL = f"""WITH {_POSTS}, {_LOCATION}
SELECT id, user_location, location FROM loc"""

SENTIMENT_BY_LOCATION_SQL = f"""WITH {_POSTS}, {_SENTIMENT}, {_LOCATION}
SELECT location, count(*) AS n_posts, avg(sentiment)::DOUBLE AS avg_sentiment
FROM ps JOIN loc USING (id) GROUP BY location"""

SENTIMENT_HISTOGRAM_SQL = f"""WITH {_POSTS}, {_SENTIMENT}
SELECT sentiment, count(*) AS n_posts FROM ps GROUP BY sentiment"""

NEGATIVE_COUNT_SQL = f"""WITH {_POSTS}, {_SENTIMENT}
SELECT count(*) FILTER (WHERE sentiment < 0) AS n_negative FROM ps"""

MOST_RETWEETED_SQL = f"""WITH {_POSTS}, {_SENTIMENT}, {_LOCATION}
SELECT retweet_count, id, sentiment, location
FROM posts JOIN ps USING (id) JOIN loc USING (id)
WHERE retweet_count IS NOT NULL ORDER BY retweet_count DESC, id LIMIT 1"""

FETCH_OUTCOME_SUMMARY_SQL = """
SELECT status_code, count(*) AS n_attempts, count(DISTINCT uid) AS n_users FROM fetch_log GROUP BY status_code"""

RECORD_FAILED_USERS_SQL = """
SELECT fetch_id, uid, status_code FROM fetch_log WHERE status_code <> 200"""

LABEL_CONSENSUS_SQL = """
WITH r AS (
  SELECT post_id, CASE lower(trim(label)) WHEN 'very negative' THEN -2 WHEN 'negative' THEN -1
         WHEN 'neutral' THEN 0 WHEN 'positive' THEN 1 WHEN 'very positive' THEN 2 END AS score
  FROM rated_posts
), v AS (
  SELECT post_id, score, count(*) AS votes FROM r WHERE score IS NOT NULL GROUP BY ALL
)
SELECT post_id, arg_min(score, (-votes, abs(score), score))::INT AS score, sum(votes)::BIGINT AS n_ratings
FROM v GROUP BY post_id"""

STRIP_NON_ASCII_SQL = r"""
SELECT id_str, tag, round_no, regexp_replace(text, '[^\x00-\x7F]', '', 'g') AS text FROM search_hits"""

ADD_TEXT_MARKERS_SQL = """
SELECT id_str, '<SOT>' || text || '<EOT>' AS text FROM search_hits"""

CLEAN_TEXT_SQL = r"""
SELECT id_str,
       regexp_replace(regexp_replace(regexp_replace(text, '\n+', '', 'g'), 'http[^ \t\n\x0B\f\r]*', '', 'g'),
                      '@[^ \t\n\x0B\f\r]*', '', 'g') AS text
FROM search_hits"""

FILTER_MIN_TOKENS_SQL = r"""
SELECT id_str, text, tag, round_no, fetched_at, n_tokens FROM (
  SELECT *, len(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+'))::INT AS n_tokens FROM search_hits
) WHERE n_tokens > 15"""

LATE_ARRIVALS_SQL = f"""WITH {_POSTS}, t AS (
  SELECT id, msg_ts, strptime(json_extract_string(doc, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created_at
  FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_ts, part_no, msg_offset) = 1
)
SELECT id, created_at, msg_ts, floor(epoch_us(msg_ts - created_at) / 1000000)::BIGINT AS delay_s
FROM t WHERE created_at IS NOT NULL AND floor(epoch_us(msg_ts - created_at) / 1000000) > 600"""

DUPLICATE_DELIVERIES_SQL = f"""WITH {_POSTS}
SELECT id, count(*) AS n_messages, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM accepted GROUP BY id HAVING count(*) >= 2"""

ORACLE_SQL = {
    "posts_per_user": POSTS_PER_USER_SQL,
    "reply_edges": REPLY_EDGES_SQL,
    "retweet_counts": RETWEET_COUNTS_SQL,
    "post_scores": POST_SCORES_SQL,
    "post_sentiment": POST_SENTIMENT_SQL,
    "sentence_sentiment": SENTENCE_SENTIMENT_SQL,
    "resolve_location": RESOLVE_LOCATION_SQL,
    "sentiment_by_location": SENTIMENT_BY_LOCATION_SQL,
    "sentiment_histogram": SENTIMENT_HISTOGRAM_SQL,
    "negative_count": NEGATIVE_COUNT_SQL,
    "most_retweeted": MOST_RETWEETED_SQL,
    "fetch_outcome_summary": FETCH_OUTCOME_SUMMARY_SQL,
    "record_failed_users": RECORD_FAILED_USERS_SQL,
    "label_consensus": LABEL_CONSENSUS_SQL,
    "strip_non_ascii": STRIP_NON_ASCII_SQL,
    "add_text_markers": ADD_TEXT_MARKERS_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "filter_min_tokens": FILTER_MIN_TOKENS_SQL,
}
