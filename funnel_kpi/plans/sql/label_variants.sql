WITH
params AS (SELECT max(snapshot_date) AS as_of FROM job_export),
latest AS (SELECT * FROM job_export WHERE snapshot_date = (SELECT as_of FROM params)),
labels AS (
    SELECT 'division' AS column_name, division AS raw FROM latest
    UNION ALL SELECT 'estimator_name', estimator_name FROM latest
    UNION ALL SELECT 'secondary_loss_type', secondary_loss_type FROM latest
)
SELECT column_name, lower(trim(nfc_normalize(raw))) AS normalized,
    count(DISTINCT raw) AS variants, count(*) AS rows
FROM labels WHERE raw IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT raw) > 1
