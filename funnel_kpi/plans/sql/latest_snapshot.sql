SELECT * FROM job_export WHERE snapshot_date = (SELECT max(snapshot_date) FROM job_export)
