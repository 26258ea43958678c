"""Per-episode state re-derived from logs: streaks, cluster consistency, priority-mix coherence, queue growth and
decision context.

The environment keeps this state in memory while an episode runs; here it is recomputed over whole tables with
:func:`~inboxeval.operators.scan.ordered_scan`, so a very long episode is still split across tasks.  Rows are
ordered by ``step`` then ``email_id``; exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rubric as R
from ..rubric import DEFAULT_RUBRIC, Rubric
from .scan import DEFAULT_BLOCK_SIZE, ordered_scan

ORDER = ("step", "email_id")

# Tie-breakers: rows equal on (step, email_id) are further ordered by the columns each job reads, so results never
# depend on the order in which tied rows arrive.
TIES = {
    "streaks": ("is_perfect",),
    "cluster": ("predicted_route",),
    "coherence": ("predicted_priority", "true_priority", "done", "stateless_http_mode"),
    "queue": ("done", "stateless_http_mode", "emails_remaining"),
    "context": ("predicted_priority", "predicted_category", "predicted_route", "is_perfect", "current_streak"),
}


def _logged(env: DataFrame) -> DataFrame:
    return env.where(F.col("episode_id").isNotNull())


def streaks(env: DataFrame, rubric: Rubric = DEFAULT_RUBRIC, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Adds ``streak``, the run of perfect rows ending at each row (NULL counts as imperfect), and its bonus."""
    imperfect = ~F.coalesce(F.col("is_perfect"), F.lit(False))
    d = ordered_scan(_logged(env), ["episode_id"], ORDER + TIES["streaks"], last_pos={"_last_miss": imperfect}, dedupe=True,
                     block_size=block_size)
    streak = (F.col("pos") - F.coalesce(F.col("_last_miss"), F.lit(0))).cast("long")
    return d.withColumn("streak", streak).withColumn(
        "streak_bonus", F.when(F.col("streak") >= rubric.streak_min, F.lit(rubric.streak_bonus)).otherwise(0.0)
    ).drop("pos", "_last_miss")


def cluster_consistency(env: DataFrame, route: str = "predicted_route", rubric: Rubric = DEFAULT_RUBRIC,
                        block_size: int = DEFAULT_BLOCK_SIZE, dedupe: bool = True, order=None) -> DataFrame:
    """Adds ``dependency_bonus``: paid from the second row of a cluster while every route so far is the same."""
    clustered = F.col("cluster_id").isNotNull() & (F.col("cluster_id") != "")
    d = _logged(env) if dedupe else env
    d = ordered_scan(d, ["episode_id", "cluster_id"], tuple(order or ORDER) + (route,),
                     maxes={"_rmax": F.col(route)}, mins={"_rmin": F.col(route)},
                     sums={"_rnull": F.col(route).isNull().cast("long")}, dedupe=dedupe, block_size=block_size)
    same = (F.col("pos") >= 2) & (F.col("_rnull") == 0) & (F.col("_rmax") == F.col("_rmin"))
    bonus = F.when(clustered & F.coalesce(same, F.lit(False)), F.lit(rubric.dependency_bonus)).otherwise(0.0)
    return d.withColumn("dependency_bonus", bonus).drop("pos", "_rmax", "_rmin", "_rnull")


def _mix_sums(pred: str, truth: str) -> dict:
    sums = {}
    for p in R.PRIORITIES:
        sums[f"_pp_{p}"] = F.coalesce(F.col(pred) == p, F.lit(False)).cast("long")
        sums[f"_tp_{p}"] = F.coalesce(F.col(truth) == p, F.lit(False)).cast("long")
    return sums


def coherence_bonus_column(rubric: Rubric = DEFAULT_RUBRIC):
    """Bonus from the running priority counts ``_pp_*`` / ``_tp_*``: 0.5 x max(0, 1 - L1 distance of shares)."""
    tot_p = sum(F.col(f"_pp_{p}") for p in R.PRIORITIES)
    tot_t = sum(F.col(f"_tp_{p}") for p in R.PRIORITIES)
    den_p = F.when(tot_p == 0, F.lit(1)).otherwise(tot_p)
    den_t = F.when(tot_t == 0, F.lit(1)).otherwise(tot_t)
    l1 = sum(F.abs(F.col(f"_pp_{p}") / den_p - F.col(f"_tp_{p}") / den_t) for p in R.PRIORITIES)
    return F.lit(rubric.coherence_weight) * F.greatest(F.lit(0.0), 1 - l1)


def episode_coherence(env: DataFrame, rubric: Rubric = DEFAULT_RUBRIC,
                      block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Adds ``coherence_bonus`` on the row that ends an episode (done and not stateless), else 0."""
    sums = _mix_sums("predicted_priority", "true_priority")
    d = ordered_scan(_logged(env), ["episode_id"], ORDER + TIES["coherence"], sums=sums, dedupe=True, block_size=block_size)
    ends = F.coalesce(F.col("done"), F.lit(False)) & ~F.coalesce(F.col("stateless_http_mode"), F.lit(False))
    return d.withColumn("coherence_bonus", F.when(ends, coherence_bonus_column(rubric)).otherwise(0.0)).drop(
        "pos", *sums)


def queue_growth(env: DataFrame, start_len: int = 10, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Adds ``queue_len`` per row, ``growth`` against the previous row (the first row's previous is ``start_len``)
    and ``injected`` when the queue grew."""
    ends = F.coalesce(F.col("done"), F.lit(False)) & ~F.coalesce(F.col("stateless_http_mode"), F.lit(False))
    qlen = F.when(ends, F.col("step")).otherwise(F.col("step") + 1 + F.col("emails_remaining"))
    d = _logged(env).withColumn("queue_len", qlen.cast("long"))
    d = ordered_scan(d, ["episode_id"], ORDER + TIES["queue"], history=F.struct(F.col("queue_len").alias("q")), history_len=1,
                     dedupe=True, block_size=block_size)
    prev = F.when(F.col("pos") == 1, F.lit(start_len).cast("long")).otherwise(F.col("history")[0]["q"])
    growth = F.col("queue_len") - prev
    return d.withColumns({"growth": growth, "injected": growth > 0}).drop("pos", "history")


def decision_context(env: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Adds the previous row's verdict and streak, and the last three decisions (oldest first)."""
    h = F.struct(F.col("predicted_priority").alias("priority"), F.col("predicted_category").alias("category"),
                 F.col("predicted_route").alias("route"), F.col("is_perfect").alias("perfect"),
                 F.col("current_streak").alias("streak"))
    d = ordered_scan(_logged(env), ["episode_id"], ORDER + TIES["context"], history=h, history_len=3, dedupe=True,
                     block_size=block_size)
    last = F.element_at(F.col("history"), -1)
    has_prev = F.size("history") > 0
    return d.withColumns({
        "prev_perfect": F.when(has_prev, last["perfect"]),
        "prev_streak": F.when(has_prev, last["streak"]),
        "last3": F.transform("history", lambda x: F.struct(x["priority"].alias("priority"),
                                                           x["category"].alias("category"),
                                                           x["route"].alias("route"))),
    }).drop("pos", "history")


# --- Independent SQL statements with ordinary windows (one partition per episode). -----------------------------

_DISTINCT = "(SELECT DISTINCT * FROM env_log WHERE episode_id IS NOT NULL)"


def _w(kind: str, keys: str = "episode_id") -> str:
    cols = ("step", "email_id") + (TIES[kind] if kind != "cluster" else ("predicted_route",))
    return f"PARTITION BY {keys} ORDER BY " + ", ".join(f"{c} NULLS FIRST" for c in cols)

STREAKS_SQL = f"""
WITH d AS (SELECT *, row_number() OVER ({_w("streaks")}) rn FROM {_DISTINCT} x),
     m AS (SELECT *, max(CASE WHEN NOT coalesce(is_perfect, false) THEN rn END)
                     OVER ({_w("streaks")} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) lm FROM d)
SELECT episode_id, step, email_id, CAST(rn - coalesce(lm, 0) AS BIGINT) streak,
       CASE WHEN rn - coalesce(lm, 0) >= 3 THEN 0.3 ELSE 0.0 END streak_bonus
FROM m
"""

CLUSTER_CONSISTENCY_SQL = f"""
WITH d AS (SELECT * FROM {_DISTINCT} x),
     w AS (SELECT *, row_number() OVER c rn, min(predicted_route) OVER c rmin, max(predicted_route) OVER c rmax,
                  count(*) FILTER (WHERE predicted_route IS NULL) OVER c rnull
           FROM d WINDOW c AS ({_w("cluster", "episode_id, cluster_id")}
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT episode_id, step, email_id,
       CASE WHEN cluster_id IS NOT NULL AND cluster_id <> '' AND rn >= 2 AND rnull = 0 AND rmin = rmax
            THEN 0.4 ELSE 0.0 END dependency_bonus
FROM w
"""

EPISODE_COHERENCE_SQL = f"""
WITH d AS (SELECT * FROM {_DISTINCT} x),
     w AS (SELECT *,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE predicted_priority = '{p}') OVER r pp_{p}, "
    f"count(*) FILTER (WHERE true_priority = '{p}') OVER r tp_{p}" for p in R.PRIORITIES) + f"""
           FROM d WINDOW r AS ({_w("coherence")} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
     t AS (SELECT *, greatest(pp_low + pp_medium + pp_high + pp_urgent, 1) dp,
                     greatest(tp_low + tp_medium + tp_high + tp_urgent, 1) dt_ FROM w)
SELECT episode_id, step, email_id,
       CASE WHEN coalesce(done, false) AND NOT coalesce(stateless_http_mode, false) THEN
         0.5 * greatest(0.0, 1 - (abs(pp_low / dp - tp_low / dt_) + abs(pp_medium / dp - tp_medium / dt_)
                                  + abs(pp_high / dp - tp_high / dt_) + abs(pp_urgent / dp - tp_urgent / dt_)))
       ELSE 0.0 END coherence_bonus
FROM t
"""

QUEUE_GROWTH_SQL = f"""
WITH d AS (SELECT *, CASE WHEN coalesce(done, false) AND NOT coalesce(stateless_http_mode, false) THEN step
                          ELSE step + 1 + emails_remaining END queue_len FROM {_DISTINCT} x),
     w AS (SELECT *, queue_len - CASE WHEN row_number() OVER ({_w("queue")}) = 1 THEN 10
                                      ELSE lag(queue_len) OVER ({_w("queue")}) END growth FROM d)
SELECT episode_id, step, email_id, CAST(queue_len AS BIGINT) queue_len, CAST(growth AS BIGINT) growth,
       growth > 0 injected
FROM w
"""

DECISION_CONTEXT_SQL = f"""
WITH d AS (SELECT * FROM {_DISTINCT} x)
SELECT episode_id, step, email_id, lag(is_perfect) OVER ({_w("context")}) prev_perfect,
       lag(current_streak) OVER ({_w("context")}) prev_streak,
       coalesce(list({{'priority': predicted_priority, 'category': predicted_category, 'route': predicted_route}})
         OVER ({_w("context")} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), []) last3
FROM d
"""
