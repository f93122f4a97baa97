SELECT snapshot_date, column_name, rows, null_rows, null_text_rows FROM (
    SELECT snapshot_date, 'job_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE job_number IS NULL) AS null_rows, count(*) FILTER (WHERE job_number = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'division' AS column_name, count(*) AS rows, count(*) FILTER (WHERE division IS NULL) AS null_rows, count(*) FILTER (WHERE division = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_received' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_received IS NULL) AS null_rows, count(*) FILTER (WHERE date_received = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_contacted' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_contacted IS NULL) AS null_rows, count(*) FILTER (WHERE date_contacted = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_inspected' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_inspected IS NULL) AS null_rows, count(*) FILTER (WHERE date_inspected = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_estimate_sent' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_estimate_sent IS NULL) AS null_rows, count(*) FILTER (WHERE date_estimate_sent = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_started' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_started IS NULL) AS null_rows, count(*) FILTER (WHERE date_started = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_closed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_closed IS NULL) AS null_rows, count(*) FILTER (WHERE date_closed = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'total_invoiced' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_invoiced IS NULL) AS null_rows, count(*) FILTER (WHERE total_invoiced = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'total_job_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_job_cost IS NULL) AS null_rows, count(*) FILTER (WHERE total_job_cost = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'working_gp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE working_gp IS NULL) AS null_rows, count(*) FILTER (WHERE working_gp = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'estimator_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE estimator_name IS NULL) AS null_rows, count(*) FILTER (WHERE estimator_name = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'total_estimates' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_estimates IS NULL) AS null_rows, count(*) FILTER (WHERE total_estimates = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'loss_category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE loss_category IS NULL) AS null_rows, count(*) FILTER (WHERE loss_category = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_estimate_approved' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_estimate_approved IS NULL) AS null_rows, count(*) FILTER (WHERE date_estimate_approved = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_invoiced' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_invoiced IS NULL) AS null_rows, count(*) FILTER (WHERE date_invoiced = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_of_cos' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_of_cos IS NULL) AS null_rows, count(*) FILTER (WHERE date_of_cos = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_of_loss' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_of_loss IS NULL) AS null_rows, count(*) FILTER (WHERE date_of_loss = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_of_majority_completion' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_of_majority_completion IS NULL) AS null_rows, count(*) FILTER (WHERE date_of_majority_completion = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'date_of_work_authorization' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_of_work_authorization IS NULL) AS null_rows, count(*) FILTER (WHERE date_of_work_authorization = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'foreman' AS column_name, count(*) AS rows, count(*) FILTER (WHERE foreman IS NULL) AS null_rows, count(*) FILTER (WHERE foreman = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'insurance_carrier' AS column_name, count(*) AS rows, count(*) FILTER (WHERE insurance_carrier IS NULL) AS null_rows, count(*) FILTER (WHERE insurance_carrier = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'job_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE job_name IS NULL) AS null_rows, count(*) FILTER (WHERE job_name = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'loss_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE loss_address IS NULL) AS null_rows, count(*) FILTER (WHERE loss_address = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'loss_city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE loss_city IS NULL) AS null_rows, count(*) FILTER (WHERE loss_city = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'loss_state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE loss_state IS NULL) AS null_rows, count(*) FILTER (WHERE loss_state = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'type_of_loss' AS column_name, count(*) AS rows, count(*) FILTER (WHERE type_of_loss IS NULL) AS null_rows, count(*) FILTER (WHERE type_of_loss = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'loss_zip' AS column_name, count(*) AS rows, count(*) FILTER (WHERE loss_zip IS NULL) AS null_rows, count(*) FILTER (WHERE loss_zip = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'marketing_person' AS column_name, count(*) AS rows, count(*) FILTER (WHERE marketing_person IS NULL) AS null_rows, count(*) FILTER (WHERE marketing_person = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'referred_by_marketing_campaign' AS column_name, count(*) AS rows, count(*) FILTER (WHERE referred_by_marketing_campaign IS NULL) AS null_rows, count(*) FILTER (WHERE referred_by_marketing_campaign = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'referred_by_contact' AS column_name, count(*) AS rows, count(*) FILTER (WHERE referred_by_contact IS NULL) AS null_rows, count(*) FILTER (WHERE referred_by_contact = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'referred_by' AS column_name, count(*) AS rows, count(*) FILTER (WHERE referred_by IS NULL) AS null_rows, count(*) FILTER (WHERE referred_by = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'referred_by_company' AS column_name, count(*) AS rows, count(*) FILTER (WHERE referred_by_company IS NULL) AS null_rows, count(*) FILTER (WHERE referred_by_company = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'referred_by_contact_category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE referred_by_contact_category IS NULL) AS null_rows, count(*) FILTER (WHERE referred_by_contact_category = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'referred_by_contact_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE referred_by_contact_type IS NULL) AS null_rows, count(*) FILTER (WHERE referred_by_contact_type = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'total_work_order_budget' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_work_order_budget IS NULL) AS null_rows, count(*) FILTER (WHERE total_work_order_budget = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'subtrade_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE subtrade_cost IS NULL) AS null_rows, count(*) FILTER (WHERE subtrade_cost = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'materials_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE materials_cost IS NULL) AS null_rows, count(*) FILTER (WHERE materials_cost = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'other_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE other_cost IS NULL) AS null_rows, count(*) FILTER (WHERE other_cost = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'referral_fee_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE referral_fee_cost IS NULL) AS null_rows, count(*) FILTER (WHERE referral_fee_cost = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'total_collected' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_collected IS NULL) AS null_rows, count(*) FILTER (WHERE total_collected = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'lien_rights_expiration' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lien_rights_expiration IS NULL) AS null_rows, count(*) FILTER (WHERE lien_rights_expiration = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'labor_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE labor_cost IS NULL) AS null_rows, count(*) FILTER (WHERE labor_cost = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'class' AS column_name, count(*) AS rows, count(*) FILTER (WHERE class IS NULL) AS null_rows, count(*) FILTER (WHERE class = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'invoice_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE invoice_number IS NULL) AS null_rows, count(*) FILTER (WHERE invoice_number = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'updated_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updated_date IS NULL) AS null_rows, count(*) FILTER (WHERE updated_date = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'job_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE job_status IS NULL) AS null_rows, count(*) FILTER (WHERE job_status = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'secondary_loss_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE secondary_loss_type IS NULL) AS null_rows, count(*) FILTER (WHERE secondary_loss_type = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'job_completion_percentage' AS column_name, count(*) AS rows, count(*) FILTER (WHERE job_completion_percentage IS NULL) AS null_rows, count(*) FILTER (WHERE job_completion_percentage = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
UNION ALL
    SELECT snapshot_date, 'referral_fee_date_paid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE referral_fee_date_paid IS NULL) AS null_rows, count(*) FILTER (WHERE referral_fee_date_paid = 'null') AS null_text_rows FROM job_export GROUP BY snapshot_date
)
