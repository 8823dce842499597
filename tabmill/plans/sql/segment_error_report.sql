-- Per school: rows, mean label and RMSE of the global least-squares line.
WITH u AS (
  SELECT school_id, addiction_level AS y, daily_usage_hours AS x FROM survey_responses
  WHERE addiction_level IS NOT NULL AND NOT isnan(addiction_level)
    AND daily_usage_hours IS NOT NULL AND NOT isnan(daily_usage_hours)),
l AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM u)
SELECT school_id, count(*) AS n, avg(y) AS mean_label, sqrt(avg((y - (l.intercept + l.slope * x)) ** 2)) AS rmse
FROM u CROSS JOIN l GROUP BY school_id
