-- Distinct raw values of each categorical column, null included, with row counts.
SELECT 'gender' AS column_name, gender AS value, count(*) AS n FROM survey_responses GROUP BY gender
UNION ALL
SELECT 'school_grade', school_grade, count(*) FROM survey_responses GROUP BY school_grade
UNION ALL
SELECT 'phone_usage_purpose', phone_usage_purpose, count(*) FROM survey_responses GROUP BY phone_usage_purpose
