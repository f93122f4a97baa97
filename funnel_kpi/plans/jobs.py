"""Every runnable reporting job, under one name space.

Each job takes a Spark session and the folder holding the input tables
(``job_export.parquet``, ``build_log.parquet``, ``forecast_month_store.parquet``,
``forecast_day_store.parquet``), builds one report and returns it as a
DataFrame. Jobs that publish a table write it under ``warehouse`` (a fresh
folder under the session's ``spark.checkpoint.dir`` when not given), record the
build in the audit log there, and return the table as stored.

Common parameters:

* ``as_of``: the run date; defaults to the date of the newest export, so a
  rerun over the same exports gives the same report.
* ``branch``: the branch label written on funnel and lead rows.
* ``now``: the build time recorded in the audit log; defaults to the UTC clock.

The jobs live in the modules imported here, by concern.
"""

from funnel_kpi.plans.branch_jobs import *
from funnel_kpi.plans.estimate_jobs import *
from funnel_kpi.plans.export_jobs import *
from funnel_kpi.plans.follow_up_jobs import *
from funnel_kpi.plans.forecast_jobs import *
from funnel_kpi.plans.incremental_jobs import *
from funnel_kpi.plans.invoice_jobs import *
from funnel_kpi.plans.job_measures import *
from funnel_kpi.plans.quality_jobs import *
from funnel_kpi.plans.report_jobs import *
from funnel_kpi.plans.run import *
from funnel_kpi.plans.stream_jobs import *
