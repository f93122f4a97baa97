SELECT snapshot_date, job_number, invoice_number, count(*) AS rows,
    (SELECT count(*) FROM (
        SELECT DISTINCT * FROM job_export d
        WHERE d.snapshot_date = e.snapshot_date
          AND d.job_number IS NOT DISTINCT FROM e.job_number
          AND d.invoice_number IS NOT DISTINCT FROM e.invoice_number)) AS distinct_rows
FROM job_export e GROUP BY snapshot_date, job_number, invoice_number
HAVING count(*) > 1
