-- Alias target (highest READY version) and distinct version count per model.
WITH v AS (SELECT DISTINCT * FROM model_versions),
top AS (SELECT model_name, version, run_id, source FROM v WHERE status = 'READY'
        QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1),
cnt AS (SELECT model_name, count(DISTINCT version) AS n_versions FROM v GROUP BY model_name)
SELECT top.model_name, CAST(top.version AS INTEGER) AS latest_version, top.run_id, top.source, cnt.n_versions
FROM top JOIN cnt USING (model_name)
