-- Least-squares line of the label on daily usage hours and its RMSE over the same rows.
WITH u AS (
  SELECT addiction_level AS y, daily_usage_hours AS x FROM survey_responses
  WHERE addiction_level IS NOT NULL AND NOT isnan(addiction_level)
    AND daily_usage_hours IS NOT NULL AND NOT isnan(daily_usage_hours)),
l AS (SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM u)
SELECT l.n, l.slope, l.intercept, sqrt(avg((u.y - (l.intercept + l.slope * u.x)) ** 2)) AS rmse
FROM u CROSS JOIN l GROUP BY l.n, l.slope, l.intercept
