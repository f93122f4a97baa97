SELECT * FROM job_export
