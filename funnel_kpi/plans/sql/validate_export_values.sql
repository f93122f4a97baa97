SELECT * FROM (
    SELECT snapshot_date, 'date_received' AS column_name, count(*) FILTER (WHERE (NULLIF(date_received, 'null') IS NOT NULL AND NOT (regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_received AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_contacted' AS column_name, count(*) FILTER (WHERE (NULLIF(date_contacted, 'null') IS NOT NULL AND NOT (regexp_matches(date_contacted, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_contacted AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_inspected' AS column_name, count(*) FILTER (WHERE (NULLIF(date_inspected, 'null') IS NOT NULL AND NOT (regexp_matches(date_inspected, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_inspected AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_estimate_sent' AS column_name, count(*) FILTER (WHERE (NULLIF(date_estimate_sent, 'null') IS NOT NULL AND NOT (regexp_matches(date_estimate_sent, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_estimate_sent AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_started' AS column_name, count(*) FILTER (WHERE (NULLIF(date_started, 'null') IS NOT NULL AND NOT (regexp_matches(date_started, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_started AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_closed' AS column_name, count(*) FILTER (WHERE (NULLIF(date_closed, 'null') IS NOT NULL AND NOT (regexp_matches(date_closed, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_closed AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'total_invoiced' AS column_name, count(*) FILTER (WHERE (NULLIF(total_invoiced, 'null') IS NOT NULL AND NOT (regexp_matches(replace(replace(total_invoiced, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(replace(replace(total_invoiced, '$', ''), ',', '') AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'total_job_cost' AS column_name, count(*) FILTER (WHERE (NULLIF(total_job_cost, 'null') IS NOT NULL AND NOT (regexp_matches(replace(replace(total_job_cost, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(replace(replace(total_job_cost, '$', ''), ',', '') AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'working_gp' AS column_name, count(*) FILTER (WHERE (NULLIF(working_gp, 'null') IS NOT NULL AND NOT (regexp_matches(replace(replace(working_gp, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(replace(replace(working_gp, '$', ''), ',', '') AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'total_estimates' AS column_name, count(*) FILTER (WHERE (NULLIF(total_estimates, 'null') IS NOT NULL AND NOT (regexp_matches(replace(replace(total_estimates, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(replace(replace(total_estimates, '$', ''), ',', '') AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_estimate_approved' AS column_name, count(*) FILTER (WHERE (NULLIF(date_estimate_approved, 'null') IS NOT NULL AND NOT (regexp_matches(date_estimate_approved, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_estimate_approved AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_invoiced' AS column_name, count(*) FILTER (WHERE (NULLIF(date_invoiced, 'null') IS NOT NULL AND NOT (regexp_matches(date_invoiced, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_invoiced AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_of_cos' AS column_name, count(*) FILTER (WHERE (NULLIF(date_of_cos, 'null') IS NOT NULL AND NOT (regexp_matches(date_of_cos, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_of_cos AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_of_loss' AS column_name, count(*) FILTER (WHERE (NULLIF(date_of_loss, 'null') IS NOT NULL AND NOT (regexp_matches(date_of_loss, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_of_loss AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_of_majority_completion' AS column_name, count(*) FILTER (WHERE (NULLIF(date_of_majority_completion, 'null') IS NOT NULL AND NOT (regexp_matches(date_of_majority_completion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_of_majority_completion AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_of_work_authorization' AS column_name, count(*) FILTER (WHERE (NULLIF(date_of_work_authorization, 'null') IS NOT NULL AND NOT (regexp_matches(date_of_work_authorization, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(date_of_work_authorization AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'total_work_order_budget' AS column_name, count(*) FILTER (WHERE (NULLIF(total_work_order_budget, 'null') IS NOT NULL AND NOT (regexp_matches(replace(replace(total_work_order_budget, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(replace(replace(total_work_order_budget, '$', ''), ',', '') AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'subtrade_cost' AS column_name, count(*) FILTER (WHERE (NULLIF(subtrade_cost, 'null') IS NOT NULL AND NOT (regexp_matches(replace(replace(subtrade_cost, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(replace(replace(subtrade_cost, '$', ''), ',', '') AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'materials_cost' AS column_name, count(*) FILTER (WHERE (NULLIF(materials_cost, 'null') IS NOT NULL AND NOT (regexp_matches(replace(replace(materials_cost, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(replace(replace(materials_cost, '$', ''), ',', '') AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'other_cost' AS column_name, count(*) FILTER (WHERE (NULLIF(other_cost, 'null') IS NOT NULL AND NOT (regexp_matches(replace(replace(other_cost, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(replace(replace(other_cost, '$', ''), ',', '') AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'referral_fee_cost' AS column_name, count(*) FILTER (WHERE (NULLIF(referral_fee_cost, 'null') IS NOT NULL AND NOT (regexp_matches(replace(replace(referral_fee_cost, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(replace(replace(referral_fee_cost, '$', ''), ',', '') AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'total_collected' AS column_name, count(*) FILTER (WHERE (NULLIF(total_collected, 'null') IS NOT NULL AND NOT (regexp_matches(replace(replace(total_collected, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(replace(replace(total_collected, '$', ''), ',', '') AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'lien_rights_expiration' AS column_name, count(*) FILTER (WHERE (NULLIF(lien_rights_expiration, 'null') IS NOT NULL AND NOT (regexp_matches(lien_rights_expiration, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(lien_rights_expiration AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'labor_cost' AS column_name, count(*) FILTER (WHERE (NULLIF(labor_cost, 'null') IS NOT NULL AND NOT (regexp_matches(replace(replace(labor_cost, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(replace(replace(labor_cost, '$', ''), ',', '') AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'updated_date' AS column_name, count(*) FILTER (WHERE (NULLIF(updated_date, 'null') IS NOT NULL AND NOT (regexp_matches(updated_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(updated_date AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'job_completion_percentage' AS column_name, count(*) FILTER (WHERE (NULLIF(job_completion_percentage, 'null') IS NOT NULL AND NOT (regexp_matches(job_completion_percentage, '^[+-]?[0-9]+(\.[0-9]+)?$') AND try_cast(job_completion_percentage AS DOUBLE) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'referral_fee_date_paid' AS column_name, count(*) FILTER (WHERE (NULLIF(referral_fee_date_paid, 'null') IS NOT NULL AND NOT (regexp_matches(referral_fee_date_paid, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') AND try_cast(referral_fee_date_paid AS TIMESTAMP) IS NOT NULL))) AS bad_values FROM job_export GROUP BY snapshot_date
) WHERE bad_values > 0
