WITH dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
    FROM (SELECT DISTINCT snapshot_date FROM job_export)
),
state AS (
    SELECT job_number, snapshot_date,
        max(CAST(NULLIF(date_received, 'null') AS TIMESTAMP)) AS date_received,
        max(CAST(NULLIF(date_contacted, 'null') AS TIMESTAMP)) AS date_contacted,
        max(CAST(NULLIF(date_inspected, 'null') AS TIMESTAMP)) AS date_inspected,
        max(CAST(NULLIF(date_estimate_sent, 'null') AS TIMESTAMP)) AS date_estimate_sent,
        max(CAST(NULLIF(date_of_work_authorization, 'null') AS TIMESTAMP)) AS date_of_work_authorization,
        max(CAST(NULLIF(date_started, 'null') AS TIMESTAMP)) AS date_started,
        max(CAST(NULLIF(date_of_majority_completion, 'null') AS TIMESTAMP)) AS date_of_majority_completion,
        max(CAST(NULLIF(referral_fee_date_paid, 'null') AS TIMESTAMP)) AS referral_fee_date_paid,
        max(CAST(NULLIF(date_invoiced, 'null') AS TIMESTAMP)) AS date_invoiced,
        max(CAST(NULLIF(date_closed, 'null') AS TIMESTAMP)) AS date_closed
    FROM job_export WHERE job_number IS NOT NULL GROUP BY job_number, snapshot_date
),
both_ AS (
    SELECT c.*, p.date_received AS p_date_received, p.date_contacted AS p_date_contacted, p.date_inspected AS p_date_inspected, p.date_estimate_sent AS p_date_estimate_sent, p.date_of_work_authorization AS p_date_of_work_authorization, p.date_started AS p_date_started, p.date_of_majority_completion AS p_date_of_majority_completion, p.referral_fee_date_paid AS p_referral_fee_date_paid, p.date_invoiced AS p_date_invoiced, p.date_closed AS p_date_closed
    FROM state c JOIN dates d ON d.snapshot_date = c.snapshot_date
    JOIN state p ON p.job_number = c.job_number AND p.snapshot_date = d.previous
)
SELECT d.snapshot_date, 'date_received' AS milestone,
    count(b.job_number) FILTER (WHERE b.p_date_received IS NULL AND b.date_received IS NOT NULL) AS newly_set,
    count(b.job_number) FILTER (WHERE b.p_date_received IS NOT NULL AND b.date_received IS NULL) AS cleared,
    count(b.job_number) FILTER (WHERE b.p_date_received <> b.date_received) AS changed
FROM dates d LEFT JOIN both_ b ON b.snapshot_date = d.snapshot_date
WHERE d.previous IS NOT NULL GROUP BY d.snapshot_date
UNION ALL
SELECT d.snapshot_date, 'date_contacted' AS milestone,
    count(b.job_number) FILTER (WHERE b.p_date_contacted IS NULL AND b.date_contacted IS NOT NULL) AS newly_set,
    count(b.job_number) FILTER (WHERE b.p_date_contacted IS NOT NULL AND b.date_contacted IS NULL) AS cleared,
    count(b.job_number) FILTER (WHERE b.p_date_contacted <> b.date_contacted) AS changed
FROM dates d LEFT JOIN both_ b ON b.snapshot_date = d.snapshot_date
WHERE d.previous IS NOT NULL GROUP BY d.snapshot_date
UNION ALL
SELECT d.snapshot_date, 'date_inspected' AS milestone,
    count(b.job_number) FILTER (WHERE b.p_date_inspected IS NULL AND b.date_inspected IS NOT NULL) AS newly_set,
    count(b.job_number) FILTER (WHERE b.p_date_inspected IS NOT NULL AND b.date_inspected IS NULL) AS cleared,
    count(b.job_number) FILTER (WHERE b.p_date_inspected <> b.date_inspected) AS changed
FROM dates d LEFT JOIN both_ b ON b.snapshot_date = d.snapshot_date
WHERE d.previous IS NOT NULL GROUP BY d.snapshot_date
UNION ALL
SELECT d.snapshot_date, 'date_estimate_sent' AS milestone,
    count(b.job_number) FILTER (WHERE b.p_date_estimate_sent IS NULL AND b.date_estimate_sent IS NOT NULL) AS newly_set,
    count(b.job_number) FILTER (WHERE b.p_date_estimate_sent IS NOT NULL AND b.date_estimate_sent IS NULL) AS cleared,
    count(b.job_number) FILTER (WHERE b.p_date_estimate_sent <> b.date_estimate_sent) AS changed
FROM dates d LEFT JOIN both_ b ON b.snapshot_date = d.snapshot_date
WHERE d.previous IS NOT NULL GROUP BY d.snapshot_date
UNION ALL
SELECT d.snapshot_date, 'date_of_work_authorization' AS milestone,
    count(b.job_number) FILTER (WHERE b.p_date_of_work_authorization IS NULL AND b.date_of_work_authorization IS NOT NULL) AS newly_set,
    count(b.job_number) FILTER (WHERE b.p_date_of_work_authorization IS NOT NULL AND b.date_of_work_authorization IS NULL) AS cleared,
    count(b.job_number) FILTER (WHERE b.p_date_of_work_authorization <> b.date_of_work_authorization) AS changed
FROM dates d LEFT JOIN both_ b ON b.snapshot_date = d.snapshot_date
WHERE d.previous IS NOT NULL GROUP BY d.snapshot_date
UNION ALL
SELECT d.snapshot_date, 'date_started' AS milestone,
    count(b.job_number) FILTER (WHERE b.p_date_started IS NULL AND b.date_started IS NOT NULL) AS newly_set,
    count(b.job_number) FILTER (WHERE b.p_date_started IS NOT NULL AND b.date_started IS NULL) AS cleared,
    count(b.job_number) FILTER (WHERE b.p_date_started <> b.date_started) AS changed
FROM dates d LEFT JOIN both_ b ON b.snapshot_date = d.snapshot_date
WHERE d.previous IS NOT NULL GROUP BY d.snapshot_date
UNION ALL
SELECT d.snapshot_date, 'date_of_majority_completion' AS milestone,
    count(b.job_number) FILTER (WHERE b.p_date_of_majority_completion IS NULL AND b.date_of_majority_completion IS NOT NULL) AS newly_set,
    count(b.job_number) FILTER (WHERE b.p_date_of_majority_completion IS NOT NULL AND b.date_of_majority_completion IS NULL) AS cleared,
    count(b.job_number) FILTER (WHERE b.p_date_of_majority_completion <> b.date_of_majority_completion) AS changed
FROM dates d LEFT JOIN both_ b ON b.snapshot_date = d.snapshot_date
WHERE d.previous IS NOT NULL GROUP BY d.snapshot_date
UNION ALL
SELECT d.snapshot_date, 'referral_fee_date_paid' AS milestone,
    count(b.job_number) FILTER (WHERE b.p_referral_fee_date_paid IS NULL AND b.referral_fee_date_paid IS NOT NULL) AS newly_set,
    count(b.job_number) FILTER (WHERE b.p_referral_fee_date_paid IS NOT NULL AND b.referral_fee_date_paid IS NULL) AS cleared,
    count(b.job_number) FILTER (WHERE b.p_referral_fee_date_paid <> b.referral_fee_date_paid) AS changed
FROM dates d LEFT JOIN both_ b ON b.snapshot_date = d.snapshot_date
WHERE d.previous IS NOT NULL GROUP BY d.snapshot_date
UNION ALL
SELECT d.snapshot_date, 'date_invoiced' AS milestone,
    count(b.job_number) FILTER (WHERE b.p_date_invoiced IS NULL AND b.date_invoiced IS NOT NULL) AS newly_set,
    count(b.job_number) FILTER (WHERE b.p_date_invoiced IS NOT NULL AND b.date_invoiced IS NULL) AS cleared,
    count(b.job_number) FILTER (WHERE b.p_date_invoiced <> b.date_invoiced) AS changed
FROM dates d LEFT JOIN both_ b ON b.snapshot_date = d.snapshot_date
WHERE d.previous IS NOT NULL GROUP BY d.snapshot_date
UNION ALL
SELECT d.snapshot_date, 'date_closed' AS milestone,
    count(b.job_number) FILTER (WHERE b.p_date_closed IS NULL AND b.date_closed IS NOT NULL) AS newly_set,
    count(b.job_number) FILTER (WHERE b.p_date_closed IS NOT NULL AND b.date_closed IS NULL) AS cleared,
    count(b.job_number) FILTER (WHERE b.p_date_closed <> b.date_closed) AS changed
FROM dates d LEFT JOIN both_ b ON b.snapshot_date = d.snapshot_date
WHERE d.previous IS NOT NULL GROUP BY d.snapshot_date
