-- Total rows and the exact 60/20/20 part sizes.
WITH c AS (SELECT count(*) AS n FROM survey_responses)
SELECT 'all' AS split, n FROM c
UNION ALL SELECT 'train', (n * 6) // 10 FROM c
UNION ALL SELECT 'val', (n * 2) // 10 FROM c
UNION ALL SELECT 'test', n - (n * 6) // 10 - (n * 2) // 10 FROM c
