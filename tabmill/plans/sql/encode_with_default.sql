-- Gender code: exact match, every other value (null included) falls back to 2.
SELECT response_id, gender,
       CAST(CASE WHEN gender = 'Female' THEN 0 WHEN gender = 'Male' THEN 1 ELSE 2 END AS INTEGER) AS gender_encode
FROM survey_responses
