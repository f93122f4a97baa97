SELECT snapshot_date, job_number, invoice_number,
    CAST(date_trunc('month', coalesce(CAST(NULLIF(date_closed, 'null') AS TIMESTAMP), CAST(NULLIF(date_started, 'null') AS TIMESTAMP))) AS TIMESTAMP) AS activity_month
FROM job_export
