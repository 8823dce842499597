-- School grade without its last two characters, read as a signed int.
SELECT response_id, school_grade,
       CASE WHEN length(school_grade) > 2
                 AND regexp_matches(trim(left(school_grade, length(school_grade) - 2)), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(left(school_grade, length(school_grade) - 2)) AS INTEGER) END AS grade_number
FROM survey_responses
