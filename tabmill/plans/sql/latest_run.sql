-- Newest run per experiment, ties to the greater run id.
SELECT experiment, run_id, start_time, status, model_path
FROM (SELECT DISTINCT experiment, run_id, start_time, status, model_path FROM model_runs)
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id DESC) = 1
