WITH dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
    FROM (SELECT DISTINCT snapshot_date FROM job_export)
),
first AS (
    SELECT job_number, min(snapshot_date) AS first_seen FROM job_export
    WHERE job_number IS NOT NULL GROUP BY job_number
),
received AS (
    SELECT f.job_number, f.first_seen, min(CAST(NULLIF(e.date_received, 'null') AS TIMESTAMP)) AS received
    FROM first f JOIN job_export e ON e.job_number = f.job_number AND e.snapshot_date = f.first_seen
    GROUP BY ALL
)
SELECT r.job_number, r.first_seen, d.previous, r.received
FROM received r JOIN dates d ON d.snapshot_date = r.first_seen
WHERE d.previous IS NOT NULL AND r.received < CAST(d.previous AS TIMESTAMP)
