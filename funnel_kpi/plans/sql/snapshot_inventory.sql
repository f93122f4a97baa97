SELECT snapshot_date, count(*) AS rows,
    count(DISTINCT job_number) AS jobs,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM job_export d WHERE d.snapshot_date = e.snapshot_date)) AS distinct_rows,
    count(DISTINCT CASE WHEN invoice_number <> 'null' THEN invoice_number END) AS invoices
FROM job_export e GROUP BY snapshot_date
