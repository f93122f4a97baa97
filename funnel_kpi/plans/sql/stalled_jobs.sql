WITH newest AS (SELECT max(snapshot_date) AS day FROM job_export),
dates AS (
    UNPIVOT (SELECT * FROM job_export WHERE snapshot_date = (SELECT day FROM newest) AND job_number IS NOT NULL)
    ON date_received, date_contacted, date_inspected, date_estimate_sent, date_of_work_authorization, date_started,
        date_of_majority_completion, referral_fee_date_paid, date_invoiced, date_closed
    INTO NAME milestone VALUE text
),
reached AS (
    SELECT division, job_number, milestone, max(CAST(text AS TIMESTAMP)) AS since,
        list_position(['date_received', 'date_contacted', 'date_inspected', 'date_estimate_sent',
            'date_of_work_authorization', 'date_started', 'date_of_majority_completion', 'referral_fee_date_paid',
            'date_invoiced', 'date_closed'], milestone) AS place
    FROM dates WHERE text <> 'null' GROUP BY division, job_number, milestone
),
waits AS (
    SELECT *, date_diff('day', CAST(since AS DATE), CAST(lead(since) OVER (
        PARTITION BY division, job_number ORDER BY place) AS DATE)) AS wait
    FROM reached
),
usual AS (
    SELECT division, milestone, quantile_disc(wait, 0.9) AS usual_days
    FROM waits WHERE wait IS NOT NULL GROUP BY division, milestone
)
SELECT w.division, job_number, w.milestone, since,
    date_diff('day', CAST(since AS DATE), (SELECT day FROM newest)) AS waited_days, usual_days
FROM waits w JOIN usual u ON w.division IS NOT DISTINCT FROM u.division AND w.milestone = u.milestone
WHERE wait IS NULL AND place < 10 AND waited_days > usual_days
