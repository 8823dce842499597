-- Grade spellings where the digit-deleting and the suffix-dropping parsers disagree.
WITH g AS (SELECT school_grade, count(*) AS n FROM survey_responses GROUP BY school_grade),
p AS (
  SELECT school_grade, n,
         TRY_CAST(NULLIF(regexp_replace(school_grade, '[^0-9]', '', 'g'), '') AS INTEGER) AS digits_value,
         CASE WHEN length(school_grade) > 2
                   AND regexp_matches(trim(left(school_grade, length(school_grade) - 2)), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(left(school_grade, length(school_grade) - 2)) AS INTEGER) END AS suffix_value
  FROM g)
SELECT school_grade, digits_value, suffix_value, n FROM p WHERE digits_value IS DISTINCT FROM suffix_value
