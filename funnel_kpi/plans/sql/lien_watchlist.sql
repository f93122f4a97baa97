WITH newest AS (SELECT max(snapshot_date) AS day FROM job_export),
lines AS (
    SELECT division, job_number,
        CAST(nullif(lien_rights_expiration, 'null') AS TIMESTAMP) AS expires,
        CAST(replace(replace(total_invoiced, '$', ''), ',', '') AS DOUBLE) AS invoiced,
        coalesce(CAST(nullif(replace(replace(total_collected, '$', ''), ',', ''), 'null') AS DOUBLE), 0) AS collected
    FROM (SELECT DISTINCT * FROM job_export WHERE snapshot_date = (SELECT day FROM newest))
    WHERE total_invoiced <> 'null' AND job_number IS NOT NULL
)
SELECT division, job_number, min(expires) AS lien_expires,
    date_diff('day', (SELECT day FROM newest), CAST(min(expires) AS DATE)) AS days_left,
    round(sum(invoiced), 2) AS invoiced, round(sum(collected), 2) AS collected,
    round(sum(invoiced) - sum(collected), 2) AS outstanding
FROM lines GROUP BY division, job_number
HAVING round(sum(invoiced) - sum(collected), 2) > 0 AND days_left >= 0
