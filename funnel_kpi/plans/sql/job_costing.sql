WITH won AS (
    SELECT DISTINCT * FROM job_export
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM job_export) AND job_number IS NOT NULL
        AND (date_started <> 'null' OR date_of_work_authorization <> 'null')
),
money AS (
    SELECT division, job_number,
        CAST(nullif(replace(replace(COLUMNS(['total_invoiced', 'total_work_order_budget', 'total_job_cost',
            'subtrade_cost', 'materials_cost', 'labor_cost', 'other_cost', 'referral_fee_cost']),
            '$', ''), ',', ''), 'null') AS DOUBLE)
    FROM won
),
jobs AS (
    SELECT division, job_number, sum(total_invoiced) AS invoiced, sum(total_work_order_budget) AS budget,
        max(total_job_cost) AS total_job_cost,
        sum(COLUMNS(['subtrade_cost', 'materials_cost', 'labor_cost', 'other_cost', 'referral_fee_cost']))
    FROM money GROUP BY division, job_number
)
SELECT division, job_number, round(invoiced, 2) AS invoiced, round(budget, 2) AS budget,
    round(total_job_cost, 2) AS total_job_cost, round(subtrade_cost, 2) AS subtrade_cost,
    round(materials_cost, 2) AS materials_cost, round(labor_cost, 2) AS labor_cost,
    round(other_cost, 2) AS other_cost, round(referral_fee_cost, 2) AS referral_fee_cost,
    round(invoiced - total_job_cost, 2) AS gross_profit, round(budget - total_job_cost, 2) AS budget_left,
    round(total_job_cost - coalesce(subtrade_cost, 0) - coalesce(materials_cost, 0) - coalesce(labor_cost, 0)
        - coalesce(other_cost, 0) - coalesce(referral_fee_cost, 0), 2) AS unbooked_cost
FROM jobs
