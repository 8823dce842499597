-- Ids with more than one row: copies versus conflicting corrections.
WITH d AS (SELECT *, count(*) AS k FROM survey_responses GROUP BY ALL)
SELECT response_id, CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(*) > 1 AS conflicting
FROM d GROUP BY response_id HAVING sum(k) > 1
