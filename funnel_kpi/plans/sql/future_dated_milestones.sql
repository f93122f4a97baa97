SELECT * FROM (
SELECT snapshot_date, 'date_received' AS milestone,
    count(*) FILTER (WHERE CAST(NULLIF(date_received, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS rows,
    max(CAST(NULLIF(date_received, 'null') AS TIMESTAMP)) FILTER (WHERE CAST(NULLIF(date_received, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS latest
FROM job_export GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'date_contacted' AS milestone,
    count(*) FILTER (WHERE CAST(NULLIF(date_contacted, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS rows,
    max(CAST(NULLIF(date_contacted, 'null') AS TIMESTAMP)) FILTER (WHERE CAST(NULLIF(date_contacted, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS latest
FROM job_export GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'date_inspected' AS milestone,
    count(*) FILTER (WHERE CAST(NULLIF(date_inspected, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS rows,
    max(CAST(NULLIF(date_inspected, 'null') AS TIMESTAMP)) FILTER (WHERE CAST(NULLIF(date_inspected, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS latest
FROM job_export GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'date_estimate_sent' AS milestone,
    count(*) FILTER (WHERE CAST(NULLIF(date_estimate_sent, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS rows,
    max(CAST(NULLIF(date_estimate_sent, 'null') AS TIMESTAMP)) FILTER (WHERE CAST(NULLIF(date_estimate_sent, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS latest
FROM job_export GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'date_of_work_authorization' AS milestone,
    count(*) FILTER (WHERE CAST(NULLIF(date_of_work_authorization, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS rows,
    max(CAST(NULLIF(date_of_work_authorization, 'null') AS TIMESTAMP)) FILTER (WHERE CAST(NULLIF(date_of_work_authorization, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS latest
FROM job_export GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'date_started' AS milestone,
    count(*) FILTER (WHERE CAST(NULLIF(date_started, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS rows,
    max(CAST(NULLIF(date_started, 'null') AS TIMESTAMP)) FILTER (WHERE CAST(NULLIF(date_started, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS latest
FROM job_export GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'date_of_majority_completion' AS milestone,
    count(*) FILTER (WHERE CAST(NULLIF(date_of_majority_completion, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS rows,
    max(CAST(NULLIF(date_of_majority_completion, 'null') AS TIMESTAMP)) FILTER (WHERE CAST(NULLIF(date_of_majority_completion, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS latest
FROM job_export GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'referral_fee_date_paid' AS milestone,
    count(*) FILTER (WHERE CAST(NULLIF(referral_fee_date_paid, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS rows,
    max(CAST(NULLIF(referral_fee_date_paid, 'null') AS TIMESTAMP)) FILTER (WHERE CAST(NULLIF(referral_fee_date_paid, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS latest
FROM job_export GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'date_invoiced' AS milestone,
    count(*) FILTER (WHERE CAST(NULLIF(date_invoiced, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS rows,
    max(CAST(NULLIF(date_invoiced, 'null') AS TIMESTAMP)) FILTER (WHERE CAST(NULLIF(date_invoiced, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS latest
FROM job_export GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, 'date_closed' AS milestone,
    count(*) FILTER (WHERE CAST(NULLIF(date_closed, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS rows,
    max(CAST(NULLIF(date_closed, 'null') AS TIMESTAMP)) FILTER (WHERE CAST(NULLIF(date_closed, 'null') AS TIMESTAMP) >= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)) AS latest
FROM job_export GROUP BY snapshot_date
) WHERE rows > 0
