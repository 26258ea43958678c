"""Per-answer grading: field matches with partial credit, the five simple task scorers, severity and phishing
terms, the offline training reward and the clamped task reward.

All are column arithmetic over a ``decisions`` table: answers after extraction (``priority``, ``category``,
``route``) joined to their truth (``true_*`` and flags).  Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rubric as R
from ..functions.labels import (in_domain, lookup, norm_label, pair_key, round_half_up,
                                sender_is_suspicious, true_or_false)
from ..rubric import DEFAULT_RUBRIC, Rubric


def field_matches(pred_p="priority", pred_c="category", pred_r="route") -> dict[str, Column]:
    """A field is right when the prediction equals the stripped, lower-cased truth and is in its domain."""
    tp, tc, tr = norm_label("true_priority"), norm_label("true_category"), norm_label("true_route")
    p, c, r = norm_label(pred_p), norm_label(pred_c), norm_label(pred_r)
    return {
        "priority_ok": F.coalesce((p == tp) & in_domain(p, R.PRIORITIES), F.lit(False)),
        "category_ok": F.coalesce((c == tc) & in_domain(c, R.CATEGORIES), F.lit(False)),
        "route_ok": F.coalesce((r == tr) & in_domain(r, R.ROUTES), F.lit(False)),
    }


def _exact_sum(rb: Rubric) -> Column:
    p, c, r = F.col("priority_ok"), F.col("category_ok"), F.col("route_ok")

    def w(ok, x):
        return F.when(ok, F.lit(x)).otherwise(F.lit(0.0))

    return (w(p, rb.priority_weight) + w(c, rb.category_weight) + w(r, rb.route_weight)
            + w(p & (c | r), rb.pair_bonus) + w(p & c & r, rb.triple_bonus))


def grade_decisions(decisions: DataFrame, rubric: Rubric = DEFAULT_RUBRIC, pred_p="priority", pred_c="category",
                    pred_r="route") -> DataFrame:
    """Adds ``priority_ok``, ``category_ok``, ``route_ok``, ``n_correct``, ``is_perfect`` and ``base_score``."""
    df = decisions.withColumns(field_matches(pred_p, pred_c, pred_r))
    p, c, r = F.col("priority_ok"), F.col("category_ok"), F.col("route_ok")
    tp, tc = norm_label("true_priority"), norm_label("true_category")
    pp, pc = norm_label(pred_p), norm_label(pred_c)
    p_credit = lookup(rubric.priority_credit, pair_key(tp, pp), 0.0)
    c_credit = lookup(rubric.category_credit, pair_key(tc, pc), 0.0)
    partial = (F.when(p, F.lit(0.0)).otherwise(rubric.priority_partial * p_credit)
               + F.when(c, F.lit(0.0)).otherwise(rubric.category_partial * c_credit))
    n_correct = p.cast("int") + c.cast("int") + r.cast("int")
    return df.withColumns({
        "n_correct": n_correct,
        "is_perfect": p & c & r,
        "base_score": round_half_up(_exact_sum(rubric) + partial, 4),
    })


def score_spam(decisions: DataFrame) -> DataFrame:
    """1.0 when truth (as stored) and prediction agree on 'is spam'."""
    true_spam = F.coalesce(F.col("true_category") == "spam", F.lit(False))
    pred_spam = F.coalesce(norm_label("category") == "spam", F.lit(False))
    return decisions.withColumn("score", F.when(true_spam == pred_spam, 1.0).otherwise(0.0))


def score_priority(decisions: DataFrame) -> DataFrame:
    """1.0 on an exact priority match against the normalised truth; no domain check."""
    ok = F.coalesce(norm_label("priority") == norm_label("true_priority"), F.lit(False))
    return decisions.withColumn("score", F.when(ok, 1.0).otherwise(0.0))


def score_full_triage(decisions: DataFrame, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Weighted exact matches over the maximum, capped at 1, to 4 places; no partial credit."""
    df = decisions.withColumns(field_matches())
    s = F.least(_exact_sum(rubric) / F.lit(rubric.max_base), F.lit(1.0))
    return df.withColumn("score", round_half_up(s, 4))


def score_escalation(decisions: DataFrame) -> DataFrame:
    """1.0 when 'is critical' equals 'routed to human_review'."""
    crit = true_or_false("is_business_critical")
    human = F.coalesce(norm_label("route") == "human_review", F.lit(False))
    return decisions.withColumn("score", F.when(crit == human, 1.0).otherwise(0.0))


def urgency_multiplier(true_priority="true_priority", rubric: Rubric = DEFAULT_RUBRIC) -> Column:
    return lookup(rubric.urgency, F.col(true_priority), 1.0)


def severity_terms(decisions: DataFrame, rubric: Rubric = DEFAULT_RUBRIC, step="step") -> DataFrame:
    """Urgency multiplier, under-prioritising penalty and late-handling penalty (both logged positive).

    Truth is read as stored; ``i = step - 1`` is the email's position in its queue.
    """
    tp = F.col("true_priority")
    pp = norm_label("priority")
    i = F.col(step) - 1
    (u_free, u_rate), (h_free, h_rate) = rubric.late_urgent, rubric.late_high
    late = (F.when((tp == "urgent") & (i > u_free), (i - u_free) * F.lit(u_rate))
            .when((tp == "high") & (i > h_free), (i - h_free) * F.lit(h_rate))
            .otherwise(F.lit(0.0)))
    return decisions.withColumns({
        "urgency_multiplier": urgency_multiplier(rubric=rubric),
        "overload_penalty": lookup(rubric.overload_penalty, pair_key(tp, pp), 0.0),
        "response_time_penalty": late.cast("double"),
    })


def phishing_terms(decisions: DataFrame, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Catch bonus (more for a suspicious sender) or miss penalty, on phishing rows only."""
    phish = true_or_false("is_phishing")
    caught = F.coalesce((norm_label("category") == "security") & (norm_label("route") == "security_team"),
                        F.lit(False))
    bonus = F.when(sender_is_suspicious("sender"), F.lit(rubric.phishing_sender_bonus)).otherwise(
        F.lit(rubric.phishing_bonus))
    return decisions.withColumns({
        "phishing_bonus": F.when(phish & caught, bonus).otherwise(F.lit(0.0)),
        "miss_penalty": F.when(phish & ~caught, F.lit(rubric.phishing_miss_penalty)).otherwise(F.lit(0.0)),
    })


def completion_rewards(decisions: DataFrame, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Offline training reward: base score x urgency, less a flat penalty for under-prioritising.

    Expects predictions from tag-only extraction without validation, so out-of-domain values stay.
    """
    graded = grade_decisions(decisions, rubric)
    tp = F.col("true_priority")
    pp = norm_label("priority")
    under = F.coalesce(tp.isin("urgent", "high") & pp.isin("low", "medium"), F.lit(False))
    reward = (F.col("base_score") * urgency_multiplier(rubric=rubric)
              - F.when(under, F.lit(rubric.training_underprioritise_penalty)).otherwise(F.lit(0.0)))
    return graded.withColumn("reward", round_half_up(reward, 4))


def clamp_reward(raw: Column, rubric: Rubric = DEFAULT_RUBRIC) -> Column:
    """``raw`` within the logged range; NULL stays NULL."""
    return F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(rubric.reward_floor)), F.lit(rubric.reward_ceiling)))
