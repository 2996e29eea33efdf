"""Review reports stated as plain SQL (DuckDB dialect), for cross-checking."""

from marketlake.plans.rounding_sql import half_up
from marketlake.plans.silver_sql import int_sql

_SCORED = f"""
SELECT *, {int_sql('review_score')} AS score, row_number() OVER () AS rid
FROM (SELECT DISTINCT * FROM order_reviews)
WHERE review_comment_message IS NOT NULL AND {int_sql('review_score')} BETWEEN 1 AND 5
"""

REVIEW_KEYWORD_COUNTS_SQL = f"""
WITH w AS (
  SELECT score, rid, unnest(string_split_regex(lower(review_comment_message), '[^\\pL\\pN]+')) AS word
  FROM ({_SCORED})),
c AS (SELECT score AS review_score, word, count(*) AS occurrences, count(DISTINCT rid) AS reviews
      FROM w WHERE word <> '' GROUP BY 1, 2)
SELECT review_score, CAST(rank AS INTEGER) AS rank, word, occurrences, reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY review_score ORDER BY occurrences DESC, word) AS rank FROM c)
WHERE rank <= 20
"""

REVIEW_RESPONSE_TIME_SQL = f"""
SELECT score AS review_score, count(*) AS reviews,
       {half_up('sum(s) * 100', 'count(*) * 3600')} AS avg_hours,
       {half_up('quantile_disc(s, 0.5) * 100', '3600')} AS median_hours
FROM (SELECT {int_sql('review_score')} AS score,
             date_diff('second', TRY_CAST(review_creation_date AS TIMESTAMP),
                       TRY_CAST(review_answer_timestamp AS TIMESTAMP)) AS s
      FROM (SELECT DISTINCT * FROM order_reviews))
WHERE score BETWEEN 1 AND 5 AND s IS NOT NULL
GROUP BY score
"""
