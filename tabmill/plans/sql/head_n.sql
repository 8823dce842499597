-- First ten rows in ingestion order.
SELECT * FROM survey_responses ORDER BY ingested_at, response_id LIMIT 10
