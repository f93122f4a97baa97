SELECT 'forecast_month_store' AS table_name, key_text, count(*) AS rows FROM (
    SELECT source || '-' || forecast_mode || '-' || strftime(week_date, '%Y-%m-%d %H:%M:%S') AS key_text
    FROM forecast_month_store
) WHERE key_text IS NOT NULL GROUP BY key_text HAVING count(*) > 1
UNION ALL
SELECT 'forecast_day_store', key_text, count(*) FROM (
    SELECT source || '-' || forecast_mode || '-' || strftime(day_forecast, '%Y-%m-%d') AS key_text
    FROM forecast_day_store
) WHERE key_text IS NOT NULL GROUP BY key_text HAVING count(*) > 1
