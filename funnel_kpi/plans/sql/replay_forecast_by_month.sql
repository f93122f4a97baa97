WITH
run_dates AS (SELECT DISTINCT snapshot_date AS as_of FROM job_export),
rows_ AS (
    SELECT
        snapshot_date,
        job_number,
        CAST(date_trunc('month', coalesce(CAST(NULLIF(date_closed, 'null') AS TIMESTAMP), CAST(NULLIF(date_started, 'null') AS TIMESTAMP))) AS TIMESTAMP) AS week_date,
        NULLIF(date_started, 'null') IS NOT NULL OR NULLIF(date_of_work_authorization, 'null') IS NOT NULL AS is_win,
        CAST(NULLIF(replace(replace(total_invoiced, '$', ''), ',', ''), 'null') AS DOUBLE) AS total_invoiced
    FROM job_export
),
agg AS (
    SELECT
        r.as_of,
        'Northside' AS source,
        x.week_date,
        count(DISTINCT x.job_number) AS jobs,
        count(DISTINCT CASE WHEN x.is_win THEN x.job_number END) AS wins,
        sum(CASE WHEN x.is_win THEN x.total_invoiced ELSE 0 END) AS total_invoiced,
        avg(CASE WHEN x.is_win AND x.total_invoiced > 0 THEN x.total_invoiced END) AS avg_total_invoiced
    FROM run_dates r JOIN rows_ x ON x.snapshot_date <= r.as_of
    GROUP BY r.as_of, x.week_date
),
filler AS (
    SELECT DISTINCT
        a.as_of,
        a.source,
        CAST(date_trunc('month', a.as_of) AS TIMESTAMP) AS week_date,
        CAST(0 AS BIGINT) AS jobs, CAST(0 AS BIGINT) AS wins,
        CAST(0 AS DOUBLE) AS total_invoiced, CAST(0 AS DOUBLE) AS avg_total_invoiced
    FROM agg a
    WHERE a.week_date = (SELECT max(b.week_date) FROM agg b WHERE b.as_of = a.as_of)
      AND NOT EXISTS (SELECT 1 FROM agg b WHERE b.as_of = a.as_of AND b.week_date IS NULL)
      AND NOT EXISTS (
          SELECT 1 FROM agg b
          WHERE b.as_of = a.as_of
            AND year(b.week_date) + month(b.week_date) = year(a.as_of) + month(a.as_of)
      )
),
funnel AS (SELECT * FROM agg UNION ALL SELECT * FROM filler),
recent AS (SELECT * FROM funnel WHERE week_date >= CAST(as_of - INTERVAL 12 MONTH AS TIMESTAMP)),
ranked AS (
    SELECT
        *,
        CAST(wins AS DOUBLE) / NULLIF(jobs, 0) AS win_pct,
        rank() OVER (PARTITION BY as_of, source ORDER BY CAST(wins AS DOUBLE) / NULLIF(jobs, 0) DESC NULLS LAST) AS best_month,
        rank() OVER (PARTITION BY as_of, source ORDER BY week_date DESC) - 1 AS last_month
    FROM recent
),
scenarios AS (
    SELECT as_of, source, 'Last Month' AS forecast_mode,
        avg(win_pct) FILTER (WHERE last_month = 1) AS previous_win_pct,
        avg(avg_total_invoiced) FILTER (WHERE last_month = 1) AS avg_total_invoiced_ytd
    FROM ranked GROUP BY as_of, source
    UNION ALL
    SELECT as_of, source, 'Best Month',
        arg_max(win_pct, week_date) FILTER (WHERE best_month = 1),
        arg_max(avg_total_invoiced, week_date) FILTER (WHERE best_month = 1)
    FROM ranked GROUP BY as_of, source
    UNION ALL
    SELECT as_of, source, 'Trailing 3 Months',
        avg(win_pct) FILTER (WHERE last_month BETWEEN 1 AND 3),
        avg(avg_total_invoiced) FILTER (WHERE last_month BETWEEN 1 AND 3)
    FROM ranked GROUP BY as_of, source
),
forecast AS (
    SELECT
        r.as_of,
        r.source, r.week_date, r.jobs, r.wins, r.total_invoiced, r.avg_total_invoiced, r.win_pct,
        r.best_month, r.last_month, r.week_date AS new_month,
        CAST(day(last_day(r.week_date)) AS BIGINT) AS days_in_month,
        CAST(day(r.as_of) AS BIGINT) AS days_to_date,
        r.jobs / CAST(day(r.as_of) AS DOUBLE) AS leads_per_day,
        s.forecast_mode,
        s.previous_win_pct,
        r.jobs / CAST(day(r.as_of) AS DOUBLE) * s.previous_win_pct AS estimated_wins_per_day,
        r.jobs / CAST(day(r.as_of) AS DOUBLE) * s.previous_win_pct * day(last_day(r.week_date)) AS wins_in_month,
        r.jobs / CAST(day(r.as_of) AS DOUBLE) * s.previous_win_pct * day(r.as_of) AS wins_to_date,
        s.avg_total_invoiced_ytd,
        r.jobs / CAST(day(r.as_of) AS DOUBLE) * s.previous_win_pct * day(last_day(r.week_date)) * s.avg_total_invoiced_ytd AS total_invoiced_in_month
    FROM ranked r JOIN scenarios s ON r.as_of = s.as_of AND r.source = s.source
    WHERE r.last_month = 0
),
latest_step AS (
    SELECT *, row_number() OVER (PARTITION BY source, forecast_mode, week_date ORDER BY as_of DESC) AS step
    FROM forecast
    WHERE week_date >= CAST(as_of - INTERVAL 12 MONTH AS TIMESTAMP)
),
new_rows AS (SELECT * EXCLUDE (as_of, step) FROM latest_step WHERE step = 1),
kept AS (
    SELECT s.* FROM forecast_month_store s
    WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE s.source = n.source AND s.forecast_mode = n.forecast_mode AND s.week_date = n.week_date)
),
replaced AS (
    SELECT n.* FROM forecast_month_store s JOIN new_rows n ON s.source = n.source AND s.forecast_mode = n.forecast_mode AND s.week_date = n.week_date
),
added AS (
    SELECT n.* FROM new_rows n
    WHERE NOT EXISTS (SELECT 1 FROM forecast_month_store s WHERE s.source = n.source AND s.forecast_mode = n.forecast_mode AND s.week_date = n.week_date)
)
SELECT * FROM kept UNION ALL SELECT * FROM replaced UNION ALL SELECT * FROM added
