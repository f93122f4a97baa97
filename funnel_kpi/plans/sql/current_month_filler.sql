WITH
params AS (SELECT max(snapshot_date) AS as_of FROM job_export),
rows_ AS (
    SELECT
        job_number,
        CAST(date_trunc('month', coalesce(CAST(NULLIF(date_closed, 'null') AS TIMESTAMP), CAST(NULLIF(date_started, 'null') AS TIMESTAMP))) AS TIMESTAMP) AS week_date,
        NULLIF(date_started, 'null') IS NOT NULL OR NULLIF(date_of_work_authorization, 'null') IS NOT NULL AS is_win,
        CAST(NULLIF(replace(replace(total_invoiced, '$', ''), ',', ''), 'null') AS DOUBLE) AS total_invoiced
    FROM job_export
),
agg AS (
    SELECT
        'Northside' AS source,
        week_date,
        count(DISTINCT job_number) AS jobs,
        count(DISTINCT CASE WHEN is_win THEN job_number END) AS wins,
        sum(CASE WHEN is_win THEN total_invoiced ELSE 0 END) AS total_invoiced,
        avg(CASE WHEN is_win AND total_invoiced > 0 THEN total_invoiced END) AS avg_total_invoiced
    FROM rows_
    GROUP BY week_date
),
filler AS (
    SELECT DISTINCT
        a.source,
        CAST(date_trunc('month', (SELECT as_of FROM params)) AS TIMESTAMP) AS week_date,
        CAST(0 AS BIGINT) AS jobs, CAST(0 AS BIGINT) AS wins,
        CAST(0 AS DOUBLE) AS total_invoiced, CAST(0 AS DOUBLE) AS avg_total_invoiced
    FROM agg a
    WHERE a.week_date = (SELECT max(week_date) FROM agg)
      AND NOT EXISTS (SELECT 1 FROM agg WHERE week_date IS NULL)
      AND NOT EXISTS (
          SELECT 1 FROM agg
          WHERE year(week_date) + month(week_date)
              = year((SELECT as_of FROM params)) + month((SELECT as_of FROM params))
      )
),
funnel AS (SELECT * FROM agg UNION ALL SELECT * FROM filler)
SELECT * FROM filler
