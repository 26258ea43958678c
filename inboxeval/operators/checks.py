"""Data-quality checks over templates, the served corpus and the two logs.

Each check (but :func:`quality_flags`) returns the offending rows, so an empty result is a pass.  Checks that compare
against a label domain fold the domain into one aggregation pass (one conditional count per value) instead of
joining a literal table, so each is a single scan with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rubric as R
from ..functions.labels import in_domain, sender_is_suspicious

ENV_NOT_NULL = ("episode_id", "email_id", "step", "true_priority", "true_category", "true_route")
CLIENT_NOT_NULL = ("email_id",)
ACCEPTED = {"true_priority": R.PRIORITIES, "true_category": R.CATEGORIES, "true_route": R.ROUTES}


def _shown(c: str) -> Column:
    """A label as printed in a flag: NULL prints as 'None'."""
    return F.coalesce(F.col(c), F.lit("None"))


def quality_flags(corpus: DataFrame) -> DataFrame:
    """Adds ``flags``: the label invariants each served email breaks, in a fixed order; empty when clean."""
    p, c, r = F.col("priority"), F.col("category"), F.col("route")
    phish = F.coalesce(F.col("is_phishing"), F.lit(False))
    crit = F.coalesce(F.col("is_business_critical"), F.lit(False))
    expected = F.try_element_at(F.create_map(*[F.lit(x) for kv in R.STANDARD_ROUTE.items() for x in kv]), c)
    items = [
        F.when(~in_domain(p, R.PRIORITIES), F.concat(F.lit("invalid_priority:"), _shown("priority"))),
        F.when(~in_domain(c, R.CATEGORIES), F.concat(F.lit("invalid_category:"), _shown("category"))),
        F.when(~in_domain(r, R.ROUTES), F.concat(F.lit("invalid_route:"), _shown("route"))),
        F.when(phish & ~F.coalesce(c == "security", F.lit(False)),
               F.concat(F.lit("phishing_category_mismatch:"), _shown("category"))),
        F.when(phish & ~F.coalesce(r == "security_team", F.lit(False)),
               F.concat(F.lit("phishing_route_mismatch:"), _shown("route"))),
        F.when(~phish & crit & ~F.coalesce(r == "human_review", F.lit(False)),
               F.concat(F.lit("critical_route_mismatch:"), _shown("route"))),
        F.when(~phish & ~crit & expected.isNotNull() & ~F.coalesce(r == expected, F.lit(False)),
               F.concat(F.lit("route_map_mismatch:expected="), expected, F.lit(",got="), _shown("route"))),
    ]
    return corpus.withColumn("flags", F.array_compact(F.array(*items)))


def _stack(df: DataFrame, names, value_cols, out_cols) -> DataFrame:
    """Turn one wide row into one row per name: (name, value...)."""
    parts = ", ".join(f"'{n}', " + ", ".join(f"`{v}`" for v in vs) for n, vs in zip(names, value_cols))
    return df.selectExpr(f"stack({len(names)}, {parts}) AS ({', '.join(out_cols)})")


def check_not_null(env: DataFrame, client: DataFrame) -> DataFrame:
    """NULL counts of the seven required columns, one scan per log; only columns with NULLs are reported."""
    e = env.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ENV_NOT_NULL])
    e = _stack(e, ENV_NOT_NULL, [[c] for c in ENV_NOT_NULL], ["column_name", "n_null"])
    e = e.select(F.lit("env_log").alias("table_name"), "column_name", "n_null")
    c = client.agg(*[F.count_if(F.col(x).isNull()).alias(x) for x in CLIENT_NOT_NULL])
    c = _stack(c, CLIENT_NOT_NULL, [[x] for x in CLIENT_NOT_NULL], ["column_name", "n_null"])
    c = c.select(F.lit("client_log").alias("table_name"), "column_name", "n_null")
    return e.unionByName(c).where(F.col("n_null") > 0)


def check_accepted_values(env: DataFrame) -> DataFrame:
    """Out-of-domain truth labels (exact text) with their row counts; NULL is not a failure here."""
    pairs = env.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ACCEPTED])))
    bad = None
    for c, dom in ACCEPTED.items():
        cond = (F.col("column_name") == c) & ~F.col("value").isin(list(dom))
        bad = cond if bad is None else (bad | cond)
    return (pairs.where(F.col("value").isNotNull() & bad)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def _standard_env(env: DataFrame) -> DataFrame:
    """Standard env rows: not phishing, not critical, no cluster; a NULL flag drops the row."""
    return env.where(~F.col("is_phishing") & ~F.col("is_business_critical") & F.col("cluster_id").isNull())


def check_category_share(env: DataFrame, min_share: float = 0.05, min_rows: int = 50) -> DataFrame:
    """Categories under ``min_share`` of standard env rows, absent ones included, once there are more than
    ``min_rows`` standard rows."""
    std = _standard_env(env)
    wide = std.agg(F.count(F.lit(1)).alias("total_n"),
                   *[F.count_if(F.col("true_category") == c).alias(c) for c in R.CATEGORIES])
    long = _stack(wide, R.CATEGORIES, [[c, "total_n"] for c in R.CATEGORIES], ["true_category", "n", "total_n"])
    return long.where((F.col("total_n") > min_rows) & (F.col("n") < F.lit(min_share) * F.col("total_n")))


def check_cluster_overflow(env: DataFrame) -> DataFrame:
    """(episode, cluster) groups of the env log with more than two rows."""
    return (env.where(F.col("cluster_id").isNotNull()).groupBy("episode_id", "cluster_id")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 2))


def check_critical_route(env: DataFrame) -> DataFrame:
    """Business-critical env rows whose true route is not human review."""
    bad = F.coalesce(F.col("true_route") != "human_review", F.lit(True))
    return env.where(F.coalesce(F.col("is_business_critical"), F.lit(False)) & bad).select(
        "episode_id", "step", "email_id", "true_route")


def check_phishing_labels(env: DataFrame) -> DataFrame:
    """Phishing env rows not labelled security / security_team (NULL labels fail)."""
    bad = (F.coalesce(F.col("true_category") != "security", F.lit(True))
           | F.coalesce(F.col("true_route") != "security_team", F.lit(True)))
    return env.where(F.coalesce(F.col("is_phishing"), F.lit(False)) & bad).select(
        "episode_id", "step", "email_id", "true_category", "true_route")


def check_template_coverage(templates: DataFrame) -> DataFrame:
    """Categories that no standard template covers."""
    std = templates.where(F.col("template_pool") == "standard")
    wide = std.agg(*[F.count_if(F.col("category") == c).alias(c) for c in R.CATEGORIES])
    return _stack(wide, R.CATEGORIES, [[c] for c in R.CATEGORIES], ["category", "n"]).where(
        F.col("n") == 0).select("category")


def check_placeholders(templates: DataFrame) -> DataFrame:
    """Unknown placeholders, written ``{name}``, in any subject or body, in all pools; one row per distinct finding."""
    parts = templates.select("template_pool", "template_idx", "cluster_id", F.inline(F.array(
        F.struct(F.lit("subject").alias("part"), F.col("subject").alias("text")),
        F.struct(F.lit("body").alias("part"), F.col("body").alias("text")))))
    found = F.array_except(F.regexp_extract_all(F.col("text"), F.lit(r"(?U)\{\w+\}"), 0),
                           F.array(*[F.lit(f"{{{k}}}") for k in R.KNOWN_PLACEHOLDERS]))
    return (parts.select("template_pool", "template_idx", "cluster_id", "part",
                         F.explode(found).alias("placeholder")).distinct())


def check_template_labels(templates: DataFrame) -> DataFrame:
    """Templates whose priority or category is missing or outside its domain."""
    bad = ~in_domain(F.col("priority"), R.PRIORITIES) | ~in_domain(F.col("category"), R.CATEGORIES)
    return templates.where(bad).select("template_pool", "template_idx", "cluster_id", "priority", "category")


def check_duplicate_subjects(templates: DataFrame) -> DataFrame:
    """Subjects held by more than one standard template."""
    return (templates.where(F.col("template_pool") == "standard").groupBy("subject")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def _clustered(c="cluster_id") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def check_episode_composition(corpus: DataFrame, size: int = 10) -> DataFrame:
    """Episodes without ``size`` emails, or lacking one phishing, one critical and two clustered emails.

    A wrong length hides the other findings.
    """
    per = corpus.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("n_emails"),
        F.count_if(F.coalesce(F.col("is_phishing"), F.lit(False))).alias("n_phishing"),
        F.count_if(F.coalesce(F.col("is_business_critical"), F.lit(False))).alias("n_critical"),
        F.count_if(_clustered()).alias("n_clustered"))
    problems = F.when(F.col("n_emails") != size, F.array(F.lit("wrong_length"))).otherwise(F.array_compact(F.array(
        F.when(F.col("n_phishing") != 1, F.lit("phishing")),
        F.when(F.col("n_critical") != 1, F.lit("critical")),
        F.when(F.col("n_clustered") != 2, F.lit("cluster")))))
    return per.select("episode_id", F.explode(problems).alias("problem"), "n_emails", "n_phishing", "n_critical",
                      "n_clustered")


def check_cluster_pairs(corpus: DataFrame) -> DataFrame:
    """Served (episode, cluster) groups with other than exactly two emails."""
    return (corpus.where(_clustered()).groupBy("episode_id", "cluster_id")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") != 2))


def check_category_presence(corpus: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Categories whose standard emails appear in under ``min_share`` of the served episodes.

    Two-level aggregation: first one row per episode with a presence flag per category, then global counts.
    """
    std = (~F.coalesce(F.col("is_phishing"), F.lit(False)) & ~F.coalesce(F.col("is_business_critical"), F.lit(False))
           & ~_clustered())
    per = corpus.groupBy("episode_id").agg(*[
        F.bool_or(std & F.coalesce(F.col("category") == c, F.lit(False))).alias(c) for c in R.CATEGORIES])
    wide = per.agg(F.count(F.lit(1)).alias("n_episodes"), *[F.count_if(F.col(c)).alias(c) for c in R.CATEGORIES])
    long = _stack(wide, R.CATEGORIES, [[c, "n_episodes"] for c in R.CATEGORIES], ["category", "present", "n_episodes"])
    return long.where(F.col("present") < F.lit(min_share) * F.col("n_episodes"))


def check_sender_signal(corpus: DataFrame, phishing_min: float = 0.90, standard_max: float = 0.05) -> DataFrame:
    """Suspicious-sender rate must be high in the phishing pool and low in the standard pool."""
    rates = (corpus.where(F.col("template_pool").isin("phishing", "standard"))
             .groupBy("template_pool")
             .agg(F.avg(sender_is_suspicious("sender").cast("double")).alias("rate"),
                  F.count(F.lit(1)).alias("n")))
    fail = (((F.col("template_pool") == "phishing") & (F.col("rate") < phishing_min))
            | ((F.col("template_pool") == "standard") & (F.col("rate") > standard_max)))
    return rates.where(fail)


# --- Independent SQL statements of each check, over tables registered under their names. ----------------------

_P = "('low','medium','high','urgent')"
_C = "('spam','newsletter','support','sales','internal','billing','security')"
_R = "('trash','archive','support_team','sales_team','inbox','billing_team','security_team','human_review')"
_CATS = "(VALUES ('spam'),('newsletter'),('support'),('sales'),('internal'),('billing'),('security')) AS d(category)"

CHECK_NOT_NULL_SQL = """
SELECT * FROM (
  SELECT 'env_log' table_name, 'episode_id' column_name, CAST(count(*) FILTER (WHERE episode_id IS NULL) AS BIGINT) n_null FROM env_log
  UNION ALL SELECT 'env_log', 'email_id', count(*) FILTER (WHERE email_id IS NULL) FROM env_log
  UNION ALL SELECT 'env_log', 'step', count(*) FILTER (WHERE step IS NULL) FROM env_log
  UNION ALL SELECT 'env_log', 'true_priority', count(*) FILTER (WHERE true_priority IS NULL) FROM env_log
  UNION ALL SELECT 'env_log', 'true_category', count(*) FILTER (WHERE true_category IS NULL) FROM env_log
  UNION ALL SELECT 'env_log', 'true_route', count(*) FILTER (WHERE true_route IS NULL) FROM env_log
  UNION ALL SELECT 'client_log', 'email_id', count(*) FILTER (WHERE email_id IS NULL) FROM client_log
) WHERE n_null > 0
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT column_name, value, CAST(count(*) AS BIGINT) n FROM (
  SELECT 'true_priority' column_name, true_priority value FROM env_log WHERE true_priority NOT IN {_P}
  UNION ALL SELECT 'true_category', true_category FROM env_log WHERE true_category NOT IN {_C}
  UNION ALL SELECT 'true_route', true_route FROM env_log WHERE true_route NOT IN {_R}
) GROUP BY ALL
"""

CHECK_CLUSTER_OVERFLOW_SQL = """
SELECT episode_id, cluster_id, CAST(count(*) AS BIGINT) n FROM env_log WHERE cluster_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 2
"""

CHECK_CRITICAL_ROUTE_SQL = """
SELECT episode_id, step, email_id, true_route FROM env_log
WHERE is_business_critical AND (true_route IS NULL OR true_route <> 'human_review')
"""

CHECK_PHISHING_LABELS_SQL = """
SELECT episode_id, step, email_id, true_category, true_route FROM env_log
WHERE is_phishing AND (true_category IS NULL OR true_category <> 'security'
                       OR true_route IS NULL OR true_route <> 'security_team')
"""

CHECK_TEMPLATE_COVERAGE_SQL = f"""
SELECT d.category FROM {_CATS}
WHERE d.category NOT IN (SELECT category FROM mail_templates WHERE template_pool = 'standard' AND category IS NOT NULL)
"""

CHECK_PLACEHOLDERS_SQL = """
WITH parts AS (
  SELECT template_pool, template_idx, cluster_id, 'subject' part, subject text FROM mail_templates
  UNION ALL SELECT template_pool, template_idx, cluster_id, 'body', body FROM mail_templates)
SELECT DISTINCT template_pool, template_idx, cluster_id, part, placeholder FROM (
  SELECT template_pool, template_idx, cluster_id, part,
         unnest(regexp_extract_all(text, '\\{\\w+\\}')) placeholder FROM parts)
WHERE placeholder NOT IN ('{name}','{product}','{plan}','{day}','{amount}','{id}')
"""

CHECK_TEMPLATE_LABELS_SQL = f"""
SELECT template_pool, template_idx, cluster_id, priority, category FROM mail_templates
WHERE priority IS NULL OR priority NOT IN {_P} OR category IS NULL OR category NOT IN {_C}
"""

CHECK_DUPLICATE_SUBJECTS_SQL = """
SELECT subject, CAST(count(*) AS BIGINT) n FROM mail_templates WHERE template_pool = 'standard'
GROUP BY subject HAVING count(*) > 1
"""

CHECK_EPISODE_COMPOSITION_SQL = """
WITH per AS (
  SELECT episode_id, CAST(count(*) AS BIGINT) n_emails,
         CAST(count(*) FILTER (WHERE is_phishing) AS BIGINT) n_phishing,
         CAST(count(*) FILTER (WHERE is_business_critical) AS BIGINT) n_critical,
         CAST(count(*) FILTER (WHERE cluster_id IS NOT NULL AND cluster_id <> '') AS BIGINT) n_clustered
  FROM mail_corpus GROUP BY episode_id)
SELECT episode_id, 'wrong_length' problem, n_emails, n_phishing, n_critical, n_clustered FROM per WHERE n_emails <> 10
UNION ALL SELECT episode_id, 'phishing', * EXCLUDE (episode_id) FROM per WHERE n_emails = 10 AND n_phishing <> 1
UNION ALL SELECT episode_id, 'critical', * EXCLUDE (episode_id) FROM per WHERE n_emails = 10 AND n_critical <> 1
UNION ALL SELECT episode_id, 'cluster', * EXCLUDE (episode_id) FROM per WHERE n_emails = 10 AND n_clustered <> 2
"""

CHECK_CLUSTER_PAIRS_SQL = """
SELECT episode_id, cluster_id, CAST(count(*) AS BIGINT) n FROM mail_corpus
WHERE cluster_id IS NOT NULL AND cluster_id <> '' GROUP BY ALL HAVING count(*) <> 2
"""

CHECK_CATEGORY_PRESENCE_SQL = f"""
WITH std AS (SELECT * FROM mail_corpus WHERE coalesce(is_phishing, false) = false
               AND coalesce(is_business_critical, false) = false AND (cluster_id IS NULL OR cluster_id = '')),
     tot AS (SELECT count(DISTINCT episode_id) n_episodes FROM mail_corpus),
     per AS (SELECT d.category, count(DISTINCT s.episode_id) present
             FROM {_CATS} LEFT JOIN std s ON s.category = d.category GROUP BY 1)
SELECT category, CAST(present AS BIGINT) present, CAST(n_episodes AS BIGINT) n_episodes FROM per, tot
WHERE present < 0.5 * n_episodes
"""

CHECK_SENDER_SIGNAL_SQL = """
WITH s AS (
  SELECT template_pool,
         CASE WHEN contains(sender, '@') AND (suffix(string_split(sender, '@')[-1], '.xyz')
              OR suffix(string_split(sender, '@')[-1], '.co') OR suffix(string_split(sender, '@')[-1], '.net'))
              THEN 1.0 ELSE 0.0 END sus
  FROM mail_corpus WHERE template_pool IN ('phishing', 'standard'))
SELECT template_pool, avg(sus)::DOUBLE rate, CAST(count(*) AS BIGINT) n FROM s GROUP BY template_pool
HAVING (template_pool = 'phishing' AND avg(sus) < 0.90) OR (template_pool = 'standard' AND avg(sus) > 0.05)
"""

QUALITY_FLAGS_SQL = f"""
SELECT email_id, list_filter([
  CASE WHEN priority IS NULL OR priority NOT IN {_P} THEN 'invalid_priority:' || coalesce(priority, 'None') END,
  CASE WHEN category IS NULL OR category NOT IN {_C} THEN 'invalid_category:' || coalesce(category, 'None') END,
  CASE WHEN route IS NULL OR route NOT IN {_R} THEN 'invalid_route:' || coalesce(route, 'None') END,
  CASE WHEN is_phishing AND coalesce(category, '') <> 'security'
       THEN 'phishing_category_mismatch:' || coalesce(category, 'None') END,
  CASE WHEN is_phishing AND coalesce(route, '') <> 'security_team'
       THEN 'phishing_route_mismatch:' || coalesce(route, 'None') END,
  CASE WHEN NOT coalesce(is_phishing, false) AND is_business_critical AND coalesce(route, '') <> 'human_review'
       THEN 'critical_route_mismatch:' || coalesce(route, 'None') END,
  CASE WHEN NOT coalesce(is_phishing, false) AND NOT coalesce(is_business_critical, false)
        AND category IN {_C} AND coalesce(route, '') <> m.expected
       THEN 'route_map_mismatch:expected=' || m.expected || ',got=' || coalesce(route, 'None') END
], lambda x: x IS NOT NULL) flags
FROM mail_corpus LEFT JOIN (VALUES ('spam','trash'),('newsletter','archive'),('support','support_team'),
  ('sales','sales_team'),('internal','inbox'),('billing','billing_team'),('security','security_team'))
  AS m(cat, expected) ON m.cat = category
"""
