-- Category combinations seen in the survey but never before 2026-01-05 UTC.
SELECT school_id, gender, school_grade, phone_usage_purpose FROM survey_responses
EXCEPT
SELECT school_id, gender, school_grade, phone_usage_purpose FROM survey_responses
WHERE ingested_at < TIMESTAMPTZ '2026-01-05 00:00:00+00'
