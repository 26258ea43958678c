"""Five-part rubrics for the two JSON-payload tasks: action plans and threat reports.

The rubrics follow Python semantics over loosely typed JSON (truthiness, ``str()`` of a value, substring tests).
Payloads are parsed once to VARIANT and scored with SQL higher-order functions, so scoring stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rubric as R
from ..functions.labels import norm_label, true_or_false
from ..functions.payload import (is_object, recover_json, sql_first_truthy, sql_is_number, sql_list,
                                 sql_pystr_lower, sql_truthy, sql_type)


def _arr(values) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")" if values else "CAST(array() AS array<string>)"


def _map(mapping) -> str:
    parts = ", ".join(f"'{k}', {_arr(v)}" for k, v in mapping.items())
    return f"map({parts})"


def _contains_any(text: str, words) -> str:
    return "(" + " OR ".join(f"contains({text}, '{w}')" for w in words) + ")"


def _payload(text: str, only: Column | None) -> Column:
    """The salvaged JSON object of ``text``; rows where ``only`` is not true skip the parse and read as having none."""
    v = recover_json(text)
    return v if only is None else F.when(F.coalesce(only, F.lit(False)), v)


def score_action_plan(decisions: DataFrame, plan_text: str = "action_plan", score: str = "score",
                      only: Column | None = None) -> DataFrame:
    """Score the action-plan payload against the email's truth: structure, systems, deadline, people, reply.

    No plan, or a payload that is not a JSON object, scores 0.  Capped at 1 and rounded to 4 places.  A caller
    that reads the score on some rows only passes ``only``; the other rows score as if they had no plan.
    """
    df = decisions.withColumn("_plan", _payload(plan_text, only))
    df = df.withColumn("_plan", F.when(is_object("_plan"), F.col("_plan")))
    objs = ("filter(coalesce(try_variant_get(_plan, '$.actions', 'array<variant>'), array()), "
            "a -> schema_of_variant(a) LIKE 'OBJECT%')")
    sys_of = sql_pystr_lower("variant_get(a, '$.system')")
    df = df.withColumns({
        "_acts": F.expr(sql_list("variant_get(_plan, '$.actions')")),
        "_objs": F.expr(objs),
        "_tp": F.col("true_priority"),
        "_tc": F.col("true_category"),
    })
    df = df.withColumns({
        "_systems": F.expr(f"array_distinct(filter(transform(_objs, a -> {sys_of}), s -> s != ''))"),
        "_expected": F.expr(
            f"array_union(coalesce(try_element_at({_map(R.EXPECTED_SYSTEMS_BY_PRIORITY)}, _tp), {_arr(())}),"
            f" coalesce(try_element_at({_map(R.EXPECTED_SYSTEMS_BY_CATEGORY)}, _tc), {_arr(())}))"),
        "_sla": F.expr(sql_first_truthy("_plan", ("sla_deadline", "sla", "deadline"))),
        "_people": F.expr(sql_list(sql_first_truthy("_plan", ("stakeholders_to_notify", "stakeholders", "notify")))),
        "_roles": F.expr(f"coalesce(try_element_at({_map(R.EXPECTED_STAKEHOLDERS)}, _tp), {_arr(())})"),
    })
    has_actions = "coalesce(size(_acts) > 0, false)"
    structure = f"IF({has_actions}, 0.2D, 0.0D)"
    systems = (f"IF({has_actions}, IF(size(_expected) > 0, "
               f"0.25D * size(array_intersect(_systems, _expected)) / size(_expected), "
               f"IF(size(_systems) > 0, 0.15D, 0.0D)), 0.0D)")
    sla_s = sql_pystr_lower("_sla")
    deadline = (f"CASE WHEN _sla IS NULL THEN 0.0D "
                f"WHEN _tp = 'urgent' AND {_contains_any(sla_s, R.DEADLINE_WORDS['urgent'])} THEN 0.2D "
                f"WHEN _tp = 'high' AND {_contains_any(sla_s, R.DEADLINE_WORDS['high'])} THEN 0.2D "
                f"WHEN _tp IN ('medium', 'low') THEN 0.15D ELSE 0.05D END")
    people_l = f"transform(_people, s -> {sql_pystr_lower('s')})"
    people = (f"CASE WHEN coalesce(size(_people), 0) = 0 THEN 0.0D "
              f"WHEN size(_roles) = 0 THEN 0.1D "
              f"ELSE 0.2D * size(filter(_roles, es -> exists({people_l}, sl -> contains(sl, es)))) / size(_roles) END")
    act_name = "variant_get(a, '$.action')"
    body_set = " OR ".join(sql_truthy(f"variant_get(a, '$.{k}')") for k in ("message", "draft", "body"))
    per_action = (f"({sql_type(act_name)} = 'STRING' AND variant_get(a, '$.action', 'string') IN "
                  f"{tuple(R.REPLY_ACTIONS)!r}) OR contains({sys_of}, 'response') OR {body_set}")
    plan_reply = " OR ".join(sql_truthy(f"variant_get(_plan, '$.{k}')") for k in ("response_draft", "draft", "reply"))
    reply = f"IF(exists(_objs, a -> {per_action}) OR {plan_reply}, 0.15D, 0.0D)"
    total = f"round(least({structure} + {systems} + {deadline} + {people} + {reply}, 1.0D), 4)"
    df = df.withColumn(score, F.expr(f"IF(_plan IS NULL, 0.0D, {total})"))
    return df.drop("_plan", "_acts", "_objs", "_tp", "_tc", "_systems", "_expected", "_sla", "_people", "_roles")


def score_threat_report(decisions: DataFrame, report_text: str = "threat_report", score: str = "score",
                        pred_category: str = "category", only: Column | None = None) -> DataFrame:
    """Score the threat-report payload: verdict, attack vector, indicators, recommended actions and risk.

    With no usable report, 0.15 when 'is phishing' agrees with 'predicted security'.  Non-phishing emails can
    earn only the verdict and a point for a structured report.  Capped at 1 and rounded to 4 places.  As with
    :func:`score_action_plan`, rows where ``only`` is not true score as if they had no report.
    """
    df = decisions.withColumn("_rep", _payload(report_text, only))
    df = df.withColumn("_rep", F.when(is_object("_rep"), F.col("_rep")))
    df = df.withColumns({
        "_phish": true_or_false("is_phishing"),
        "_said_security": F.coalesce(norm_label(pred_category) == "security", F.lit(False)),
        "_flag": F.expr("CASE WHEN variant_get(_rep, '$.is_threat') IS NOT NULL THEN variant_get(_rep, '$.is_threat')"
                        " ELSE variant_get(_rep, '$.threat_detected') END"),
        "_kind": F.expr(sql_pystr_lower("variant_get(_rep, '$.threat_type')")),
        "_riskv": F.expr("variant_get(_rep, '$.risk_score')"),
        "_inds": F.expr(sql_list("variant_get(_rep, '$.indicators')")),
        "_recs": F.expr(sql_list("variant_get(_rep, '$.recommended_actions')")),
    })
    df = df.withColumns({
        "_flag_set": F.expr(sql_truthy("_flag")),
        "_risk": F.expr(f"CASE WHEN _riskv IS NULL THEN 0.0D WHEN {sql_is_number('_riskv')} "
                        f"THEN variant_get(_riskv, '$', 'double') WHEN {sql_type('_riskv')} = 'BOOLEAN' "
                        f"THEN IF(variant_get(_riskv, '$', 'boolean'), 1.0D, 0.0D) END"),
        "_nkeys": F.expr("size(json_object_keys(to_json(_rep)))"),
    })
    benign = _arr(R.BENIGN_THREAT_TYPES)
    verdict_phish = f"IF(_flag_set OR NOT array_contains({benign}, _kind) OR coalesce(_risk > 5, false), 0.3D, 0.0D)"
    verdict_clean = (f"CASE WHEN NOT _flag_set AND array_contains({_arr(R.BENIGN_THREAT_TYPES + ('low_risk',))}, _kind)"
                     f" THEN 0.3D WHEN coalesce(_risk <= 3, false) THEN 0.2D ELSE 0.0D END")
    vector = (f"CASE WHEN _kind = '' THEN 0.0D WHEN exists({_arr(R.ATTACK_VECTORS)}, v -> contains(_kind, v)) "
              f"THEN 0.2D ELSE 0.05D END")
    inds_l = f"transform(_inds, i -> replace({sql_pystr_lower('i')}, ' ', '_'))"
    ind_hits = f"size(filter({_arr(R.PHISHING_INDICATORS)}, k -> exists({inds_l}, il -> contains(il, k))))"
    indicators = (f"CASE WHEN coalesce(size(_inds), 0) = 0 THEN 0.0D WHEN {ind_hits} >= 3 THEN 0.2D "
                  f"WHEN {ind_hits} = 2 THEN 0.15D WHEN {ind_hits} = 1 THEN 0.1D ELSE 0.05D END")
    recs_s = f"array_join(transform(_recs, a -> {sql_pystr_lower('a')}), ' ')"
    rec_hits = f"size(filter({_arr(R.GOOD_ACTIONS)}, g -> contains({recs_s}, g)))"
    recs = (f"CASE WHEN coalesce(size(_recs), 0) = 0 THEN 0.0D WHEN {rec_hits} >= 2 THEN 0.15D "
            f"WHEN {rec_hits} = 1 THEN 0.1D ELSE 0.05D END")
    risk = ("CASE WHEN _risk IS NULL THEN 0.0D WHEN _risk >= 7 AND _risk <= 10 THEN 0.15D "
            "WHEN _risk >= 5 AND _risk < 7 THEN 0.1D WHEN _risk > 0 THEN 0.05D ELSE 0.0D END")
    phish_total = f"{verdict_phish} + {vector} + {indicators} + {recs} + {risk}"
    clean_total = f"{verdict_clean} + IF(_nkeys >= 3, 0.1D, 0.0D)"
    expr = (f"CASE WHEN _rep IS NULL THEN IF(_phish = _said_security, 0.15D, 0.0D) "
            f"WHEN _phish THEN round(least({phish_total}, 1.0D), 4) "
            f"ELSE round(least({clean_total}, 1.0D), 4) END")
    df = df.withColumn(score, F.expr(expr))
    return df.drop("_rep", "_phish", "_said_security", "_flag", "_kind", "_riskv", "_inds", "_recs", "_flag_set",
                   "_risk", "_nkeys")
