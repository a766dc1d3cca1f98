"""Queries over recorded hyper-parameter search histories.

A history has one row per reported cross-validation step of a trial
(``study_id``, ``phase``, ``trial``, ``step``, ``running_rmse``, ``state``,
``params``, ``reported_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIAL_KEY = ["study_id", "phase", "trial"]
REPORT_KEY = ["study_id", "phase", "trial", "step"]
STARTUP_TRIALS = 5
FINAL_STEP = 5

# Phase two searches a box around the phase one winner b:
# (parameter, lower bound, upper bound, log scale, integer).
PHASE_TWO_BOX = [
    ("n_estimators", lambda b: F.greatest(F.lit(500.0), b - 200), lambda b: b + 200, False, True),
    ("learning_rate", lambda b: F.greatest(F.lit(0.005), 0.7 * b), lambda b: 1.3 * b, True, False),
    ("max_depth", lambda b: F.greatest(F.lit(2.0), b - 2), lambda b: F.least(F.lit(12.0), b + 2),
     False, True),
    ("min_child_weight", lambda b: F.greatest(F.lit(1.0), b - 2), lambda b: b + 2, False, True),
    ("subsample", lambda b: F.greatest(F.lit(0.5), b - 0.1), lambda b: F.least(F.lit(1.0), b + 0.1),
     False, False),
    ("colsample_bytree", lambda b: F.greatest(F.lit(0.5), b - 0.1),
     lambda b: F.least(F.lit(1.0), b + 0.1), False, False),
    ("reg_lambda", lambda b: F.greatest(F.lit(0.001), 0.5 * b), lambda b: 1.5 * b, True, False),
    ("reg_alpha", lambda b: F.greatest(F.lit(0.001), 0.5 * b), lambda b: 1.5 * b, True, False),
]


def distinct_reports(trials: DataFrame) -> DataFrame:
    """One row per reported step; repeated reports are exact copies."""
    return trials.dropDuplicates(REPORT_KEY)


def _list_median(values):
    """Median of a sorted array (mean of the two middle values when even); NULL if empty."""
    k = F.size(values)
    lower = F.element_at(values, F.floor((k + 1) / 2).cast("int"))
    upper = F.element_at(values, F.floor(k / 2).cast("int") + 1)
    return F.when(k > 0, (lower + upper) / 2)


def median_prune(trials: DataFrame, startup: int = STARTUP_TRIALS) -> DataFrame:
    """First step at which the median rule would stop each trial.

    A report of trial T at step s and time t is checked against the trials
    that completed (state COMPLETE, last report) before t. With at least
    ``startup`` of them, T is pruned when its best running RMSE up to s exceeds
    the median of their running RMSE at step s.

    Both conditions are running aggregates over a time-ordered sequence of
    completion and report events: a running count per study and phase, and a
    running median per study, phase and step. No pair of trials is formed;
    each window holds the reports of one search.
    """
    reports = distinct_reports(trials).where(F.col("running_rmse").isNotNull())
    by_trial = Window.partitionBy(*TRIAL_KEY).orderBy("step") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    checks = reports.withColumn("best", F.min("running_rmse").over(by_trial))
    done = (reports.where(F.col("state") == "COMPLETE").groupBy(*TRIAL_KEY)
            .agg(F.max("reported_at").alias("finished_at")))

    # Events ordered by time; at equal times a report (kind 0) precedes a
    # completion (kind 1), so only strictly earlier completions count.
    report_events = checks.select(*REPORT_KEY, F.col("reported_at").alias("at"), F.lit(0).alias("kind"),
                                  "best", F.lit(None).cast("double").alias("value"))
    completion_events = done.select(*TRIAL_KEY, F.lit(None).cast("int").alias("step"),
                                    F.col("finished_at").alias("at"), F.lit(1).alias("kind"),
                                    F.lit(None).cast("double").alias("best"),
                                    F.lit(None).cast("double").alias("value"))
    upto = Window.unboundedPreceding, Window.currentRow
    counted = (report_events.unionByName(completion_events)
               .withColumn("completed", F.sum("kind").over(
                   Window.partitionBy("study_id", "phase").orderBy("at", "kind").rowsBetween(*upto)))
               .where(F.col("kind") == 0).select(*REPORT_KEY, "completed"))

    step_values = (reports.join(done, TRIAL_KEY)
                   .select("study_id", "phase", F.lit(None).cast("int").alias("trial"), "step",
                           F.col("finished_at").alias("at"), F.lit(1).alias("kind"),
                           F.lit(None).cast("double").alias("best"),
                           F.col("running_rmse").alias("value")))
    # Running median: the sorted values of trials completed so far in this
    # study, phase and step (one search's trials, a bounded list).
    seen = F.array_sort(F.collect_list("value").over(
        Window.partitionBy("study_id", "phase", "step").orderBy("at", "kind").rowsBetween(*upto)))
    medians = (report_events.unionByName(step_values)
               .withColumn("_seen", seen)
               .where(F.col("kind") == 0)
               .select(*REPORT_KEY, "best", _list_median(F.col("_seen")).alias("median")))

    pruned = (medians.join(counted, REPORT_KEY)
              .where((F.col("completed") >= startup) & (F.col("best") > F.col("median"))))
    return pruned.groupBy(*TRIAL_KEY).agg(F.min("step").alias("pruned_at_step"))


def best_trials(trials: DataFrame, final_step: int = FINAL_STEP) -> DataFrame:
    """The COMPLETE trial with the lowest final running RMSE per study and phase.

    Ties go to the lowest trial number. The winner is a ``min`` over
    (score, trial, params) structs, an aggregate combined map-side.
    """
    finals = (distinct_reports(trials)
              .where((F.col("state") == "COMPLETE") & (F.col("step") == final_step)
                     & F.col("running_rmse").isNotNull()))
    best = finals.groupBy("study_id", "phase").agg(
        F.min(F.struct(F.col("running_rmse").alias("cv_rmse"), "trial", "params")).alias("w"))
    return best.select("study_id", "phase", "w.trial", "w.cv_rmse", "w.params")


def phase_two_bounds(trials: DataFrame) -> DataFrame:
    """The narrow search box around each study's phase one winner, one row per parameter."""
    winners = best_trials(trials).where(F.col("phase") == 1)
    rows = []
    for name, low, high, log_scale, integer in PHASE_TWO_BOX:
        b = F.col("params")[name].cast("double")
        rows.append(F.struct(F.lit(name).alias("param"), low(b).cast("double").alias("low"),
                             high(b).cast("double").alias("high"), F.lit(log_scale).alias("log_scale"),
                             F.lit(integer).alias("integer")))
    return winners.select("study_id", F.explode(F.array(*rows)).alias("b")).select("study_id", "b.*")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``tuning_trials`` view.
# ---------------------------------------------------------------------------

_REPORTS_CTE = """WITH d AS (
  SELECT * FROM tuning_trials QUALIFY row_number() OVER (PARTITION BY study_id, phase, trial, step) = 1
)
"""

MEDIAN_PRUNE_TRIALS_SQL = _REPORTS_CTE + """, r AS (SELECT * FROM d WHERE running_rmse IS NOT NULL),
b AS (
  SELECT *, min(running_rmse) OVER (PARTITION BY study_id, phase, trial ORDER BY step
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM r
), c AS (
  SELECT study_id, phase, trial, max(reported_at) AS finished_at FROM r
  WHERE state = 'COMPLETE' GROUP BY ALL
), k AS (
  SELECT b.study_id, b.phase, b.trial, b.step, b.best,
    (SELECT count(*) FROM c WHERE c.study_id = b.study_id AND c.phase = b.phase
       AND c.finished_at < b.reported_at) AS completed,
    (SELECT median(x.running_rmse) FROM c JOIN r x ON x.study_id = c.study_id AND x.phase = c.phase
       AND x.trial = c.trial
     WHERE c.study_id = b.study_id AND c.phase = b.phase AND x.step = b.step
       AND c.finished_at < b.reported_at) AS med
  FROM b
)
SELECT study_id, phase, trial, min(step) AS pruned_at_step FROM k
WHERE completed >= 5 AND best > med GROUP BY ALL"""

BEST_TRIALS_SQL = _REPORTS_CTE + """SELECT study_id, phase, trial, running_rmse AS cv_rmse, params
FROM d WHERE state = 'COMPLETE' AND step = 5 AND running_rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_id, phase ORDER BY running_rmse, trial) = 1"""

PHASE_TWO_BOUNDS_SQL = "WITH w AS (" + BEST_TRIALS_SQL + \
    "), p AS (SELECT study_id, params AS b FROM w WHERE phase = 1)\n" + "\nUNION ALL\n".join([
        "SELECT study_id, 'n_estimators' AS param, CAST(greatest(500, b.n_estimators - 200) AS DOUBLE) AS low, "
        "CAST(b.n_estimators + 200 AS DOUBLE) AS high, false AS log_scale, true AS integer FROM p",
        "SELECT study_id, 'learning_rate', greatest(0.005, 0.7 * b.learning_rate), 1.3 * b.learning_rate, "
        "true, false FROM p",
        "SELECT study_id, 'max_depth', CAST(greatest(2, b.max_depth - 2) AS DOUBLE), "
        "CAST(least(12, b.max_depth + 2) AS DOUBLE), false, true FROM p",
        "SELECT study_id, 'min_child_weight', CAST(greatest(1, b.min_child_weight - 2) AS DOUBLE), "
        "CAST(b.min_child_weight + 2 AS DOUBLE), false, true FROM p",
        "SELECT study_id, 'subsample', greatest(0.5, b.subsample - 0.1), least(1.0, b.subsample + 0.1), "
        "false, false FROM p",
        "SELECT study_id, 'colsample_bytree', greatest(0.5, b.colsample_bytree - 0.1), "
        "least(1.0, b.colsample_bytree + 0.1), false, false FROM p",
        "SELECT study_id, 'reg_lambda', greatest(0.001, 0.5 * b.reg_lambda), 1.5 * b.reg_lambda, "
        "true, false FROM p",
        "SELECT study_id, 'reg_alpha', greatest(0.001, 0.5 * b.reg_alpha), 1.5 * b.reg_alpha, "
        "true, false FROM p",
    ])
