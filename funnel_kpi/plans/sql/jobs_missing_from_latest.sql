WITH per_export AS (
    SELECT job_number, snapshot_date, count(*) AS n FROM job_export
    WHERE job_number IS NOT NULL GROUP BY ALL
)
SELECT job_number, max(snapshot_date) AS last_seen, arg_max(n, snapshot_date) AS rows_last_seen
FROM per_export GROUP BY job_number
HAVING max(snapshot_date) < (SELECT max(snapshot_date) FROM job_export)
