-- School grade with every non-digit deleted, read as an int.
SELECT response_id, school_grade,
       TRY_CAST(NULLIF(regexp_replace(school_grade, '[^0-9]', '', 'g'), '') AS INTEGER) AS school_grade_encode
FROM survey_responses
