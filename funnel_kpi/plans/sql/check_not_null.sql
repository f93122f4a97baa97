SELECT 'forecast_month_store' AS table_name, 'source' AS column_name, count(*) FILTER (WHERE "source" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'week_date' AS column_name, count(*) FILTER (WHERE "week_date" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'jobs' AS column_name, count(*) FILTER (WHERE "jobs" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'wins' AS column_name, count(*) FILTER (WHERE "wins" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'total_invoiced' AS column_name, count(*) FILTER (WHERE "total_invoiced" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'avg_total_invoiced' AS column_name, count(*) FILTER (WHERE "avg_total_invoiced" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'win_pct' AS column_name, count(*) FILTER (WHERE "win_pct" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'best_month' AS column_name, count(*) FILTER (WHERE "best_month" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'last_month' AS column_name, count(*) FILTER (WHERE "last_month" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'new_month' AS column_name, count(*) FILTER (WHERE "new_month" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'days_in_month' AS column_name, count(*) FILTER (WHERE "days_in_month" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'days_to_date' AS column_name, count(*) FILTER (WHERE "days_to_date" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'leads_per_day' AS column_name, count(*) FILTER (WHERE "leads_per_day" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'forecast_mode' AS column_name, count(*) FILTER (WHERE "forecast_mode" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'previous_win_pct' AS column_name, count(*) FILTER (WHERE "previous_win_pct" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'estimated_wins_per_day' AS column_name, count(*) FILTER (WHERE "estimated_wins_per_day" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'wins_in_month' AS column_name, count(*) FILTER (WHERE "wins_in_month" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'wins_to_date' AS column_name, count(*) FILTER (WHERE "wins_to_date" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'avg_total_invoiced_ytd' AS column_name, count(*) FILTER (WHERE "avg_total_invoiced_ytd" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_month_store' AS table_name, 'total_invoiced_in_month' AS column_name, count(*) FILTER (WHERE "total_invoiced_in_month" IS NULL) AS null_rows FROM forecast_month_store
UNION ALL
SELECT 'forecast_day_store' AS table_name, 'source' AS column_name, count(*) FILTER (WHERE "source" IS NULL) AS null_rows FROM forecast_day_store
UNION ALL
SELECT 'forecast_day_store' AS table_name, 'forecast_mode' AS column_name, count(*) FILTER (WHERE "forecast_mode" IS NULL) AS null_rows FROM forecast_day_store
UNION ALL
SELECT 'forecast_day_store' AS table_name, 'day_forecast' AS column_name, count(*) FILTER (WHERE "day_forecast" IS NULL) AS null_rows FROM forecast_day_store
UNION ALL
SELECT 'forecast_day_store' AS table_name, 'leads' AS column_name, count(*) FILTER (WHERE "leads" IS NULL) AS null_rows FROM forecast_day_store
UNION ALL
SELECT 'forecast_day_store' AS table_name, 'starts' AS column_name, count(*) FILTER (WHERE "starts" IS NULL) AS null_rows FROM forecast_day_store
UNION ALL
SELECT 'forecast_day_store' AS table_name, 'estimated_wins' AS column_name, count(*) FILTER (WHERE "estimated_wins" IS NULL) AS null_rows FROM forecast_day_store
UNION ALL
SELECT 'build_log' AS table_name, 'dataset' AS column_name, count(*) FILTER (WHERE "dataset" IS NULL) AS null_rows FROM build_log
UNION ALL
SELECT 'build_log' AS table_name, 'table' AS column_name, count(*) FILTER (WHERE "table" IS NULL) AS null_rows FROM build_log
UNION ALL
SELECT 'build_log' AS table_name, 'last_build' AS column_name, count(*) FILTER (WHERE "last_build" IS NULL) AS null_rows FROM build_log
UNION ALL
SELECT 'build_log' AS table_name, 'rows' AS column_name, count(*) FILTER (WHERE "rows" IS NULL) AS null_rows FROM build_log
UNION ALL
SELECT 'build_log' AS table_name, 'diff_last_run' AS column_name, count(*) FILTER (WHERE "diff_last_run" IS NULL) AS null_rows FROM build_log
