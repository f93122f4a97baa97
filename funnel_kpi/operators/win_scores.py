"""Win probability of leads, from what is known when a lead comes in.

A logistic regression over hashed labels learns from decided jobs; a fifth of them is held out to
tell whether the probabilities are worth more than the plain win share.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_kpi.sources.tables import new_run_dir, stored

log = logging.getLogger(__name__)

# Labels filled in when a lead is received.
RECEIPT_LABELS = [
    "division",
    "type_of_loss",
    "loss_category",
    "class",
    "insurance_carrier",
    "city",
    "state_province",
    "zip_postal_code",
    "marketing_person",
    "referred_by_marketing_campaign",
    "referred_by_contact",
    "referred_by",
    "referred_by_company",
    "referred_by_contact_category",
    "referred_by_contact_type",
]

HELD_OUT_ONE_IN = 5
# Weight of the pull towards zero, in jobs: with more jobs to learn from it matters less.
PENALTY_JOBS = 15.0
# Probabilities stay this far from 0 and 1.
MARGIN = 1e-6


def lead_outcomes(clean: DataFrame) -> DataFrame:
    """One row per job: ``job_number``, ``outcome`` and ``traits``, the labels known on receipt.

    A job is ``won`` once any row is started or authorized, else ``lost`` once any is closed, else
    ``open``. Labels are compared without case and surrounding space. Where the rows of a job
    disagree, its first and last label in alphabetical order count, which bounds a job's traits.
    Rows without a job number are left out.
    """

    def trait(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("null")))

    labels = {c: F.lower(F.trim(c)) for c in RECEIPT_LABELS}
    jobs = (
        clean.where(F.col("job_number").isNotNull())
        .groupBy("job_number")
        .agg(
            (F.count(F.coalesce("date_started", "date_of_work_authorization")) > 0).alias("won"),
            (F.count("date_closed") > 0).alias("closed"),
            F.min("date_received").alias("received"),
            *[F.min(v).alias(f"first_{c}") for c, v in labels.items()],
            *[F.max(v).alias(f"last_{c}") for c, v in labels.items()],
        )
    )
    received = {"year": F.year("received"), "month": F.month("received"), "weekday": F.dayofweek("received")}
    traits = [trait(name, value) for name, value in received.items()]
    traits += [trait(c, F.col(f"{end}_{c}")) for c in RECEIPT_LABELS for end in ("first", "last")]
    outcome = F.when(F.col("won"), "won").when(F.col("closed"), "lost").otherwise("open")
    return jobs.select("job_number", outcome.alias("outcome"), F.array_distinct(F.array(*traits)).alias("traits"))


def score_leads(spark: SparkSession, jobs: DataFrame) -> DataFrame:
    """``job_number``, ``outcome``, ``held_out`` and ``win_probability`` of every job.

    ``jobs`` is what :func:`lead_outcomes` returns. Decided jobs are held out by a hash of their
    number, whatever their outcome. The log loss over them is logged beside that of always
    predicting the learning jobs' win share. That share, smoothed, is also the prediction while
    the learning jobs know only one outcome or none.
    """
    decided = F.col("outcome") != "open"
    held_out = decided & (F.crc32(F.col("job_number").cast("binary")) % HELD_OUT_ONE_IN == 0)
    hashed = HashingTF(inputCol="traits", outputCol="features", binary=True)
    jobs = stored(spark, jobs.withColumn("held_out", held_out))
    learning = jobs.where(decided & ~F.col("held_out")).withColumn("label", (F.col("outcome") == "won").cast("double"))
    n, wins = learning.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    share = (wins + 1) / (n + 2)
    if 0 < wins < n:
        path = new_run_dir(spark)
        LogisticRegression(regParam=PENALTY_JOBS / n, standardization=False, tol=1e-5).fit(hashed.transform(learning)).save(path)
        # A fitted model keeps its training summary and with it the session, which tasks can't
        # always receive; a loaded one has none.
        model = LogisticRegressionModel.load(path)
        scored = model.transform(hashed.transform(jobs))
        probability = F.least(F.greatest(vector_to_array("probability")[1], F.lit(MARGIN)), F.lit(1 - MARGIN))
    else:
        scored, probability = jobs, F.lit(share)
    scores = stored(spark, scored.select("job_number", "outcome", "held_out", probability.alias("win_probability")))
    loss, constant = held_out_loss(scores, share)
    if loss is not None:
        log.info("log loss over held-out leads: %.4f; always predicting %.4f: %.4f", loss, share, constant)
    return scores


def held_out_loss(scores: DataFrame, share: float) -> tuple[float | None, float | None]:
    """Mean log loss of the held-out jobs' probabilities, and of predicting ``share`` for all."""

    def loss(probability: Column) -> Column:
        return F.avg(-F.ln(F.when(F.col("outcome") == "won", probability).otherwise(1 - probability)))

    return tuple(scores.where("held_out").agg(loss(F.col("win_probability")), loss(F.lit(share))).first())
