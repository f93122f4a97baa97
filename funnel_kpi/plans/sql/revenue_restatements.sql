WITH lines AS (
    SELECT snapshot_date, job_number, invoice_number,
        date_trunc('month', CAST(nullif(date_invoiced, 'null') AS TIMESTAMP)) AS month,
        sum(CAST(replace(replace(total_invoiced, '$', ''), ',', '') AS DOUBLE)) AS amount
    FROM (SELECT DISTINCT * FROM job_export)
    WHERE total_invoiced <> 'null'
    GROUP BY ALL
),
steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM job_export)
),
pairs AS (
    SELECT later, month, job_number, invoice_number,
        sum(amount) FILTER (WHERE snapshot_date = earlier) AS old,
        sum(amount) FILTER (WHERE snapshot_date = later) AS new
    FROM steps JOIN lines ON snapshot_date IN (earlier, later)
    WHERE earlier IS NOT NULL
    GROUP BY ALL
)
SELECT later AS snapshot_date, CAST(month AS TIMESTAMP) AS month,
    round(coalesce(sum(old), 0), 2) AS invoiced_before,
    round(coalesce(sum(new), 0), 2) AS invoiced_after,
    round(coalesce(sum(new) FILTER (WHERE old IS NULL), 0), 2) AS added,
    round(coalesce(-sum(old) FILTER (WHERE new IS NULL), 0), 2) AS removed,
    round(coalesce(sum(new - old), 0), 2) AS changed
FROM pairs GROUP BY later, month
