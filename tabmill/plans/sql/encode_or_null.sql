-- Phone usage purpose code: exact match, anything else null.
SELECT response_id, phone_usage_purpose,
       CAST(CASE phone_usage_purpose WHEN 'Browsing' THEN 0 WHEN 'Education' THEN 1 WHEN 'Social Media' THEN 2
            WHEN 'Gaming' THEN 3 WHEN 'Other' THEN 4 END AS INTEGER) AS phone_usage_purpose_encode
FROM survey_responses
