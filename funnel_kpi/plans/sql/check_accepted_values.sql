SELECT 'forecast_month_store' AS table_name, forecast_mode, count(*) AS rows
FROM forecast_month_store
WHERE forecast_mode IS NOT NULL AND forecast_mode NOT IN ('Last Month', 'Best Month', 'Trailing 3 Months')
GROUP BY forecast_mode
UNION ALL
SELECT 'forecast_day_store', forecast_mode, count(*)
FROM forecast_day_store
WHERE forecast_mode IS NOT NULL AND forecast_mode NOT IN ('Last Month', 'Best Month', 'Trailing 3 Months')
GROUP BY forecast_mode
