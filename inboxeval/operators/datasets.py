"""Dataset construction: labelled corpora and evaluation sets from the template pool, chat-format training rows,
and replay prompts with episode context.

Random draws are hashes of (seed, purpose, row key), so results depend only on the seed and the input, never on
partitioning or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import rubric as R
from ..functions.labels import in_domain, lookup
from .scan import DEFAULT_BLOCK_SIZE, ordered_scan

# Values drawn for template placeholders and sender names (our own wording).
FIRST_NAMES = ("Ana", "Bjørn", "Chloé", "Dário", "Émile", "Farah", "Göran", "Hana", "Iñigo", "Jana", "Kofi",
               "Léa", "Mateo", "Nóra", "Olu", "Priya", "Quinn", "Rūta", "Søren", "Tomás", "Uma", "Vítor", "Wen", "Yara")
LAST_NAMES = ("Okafor", "Lindqvist", "Moreau", "Santos", "Nakamura", "Haddad", "Kowalski", "Ibáñez", "Novák",
              "Fischer", "Mensah", "Rossi", "Dubois", "Sørensen", "Tanaka", "García")
PRODUCTS = ("Northdesk", "Cobaltsync", "Ledgerly", "Brightpost", "Quarry", "Helmline", "Tidecast", "Parcelix")
PLANS = ("Starter", "Team", "Business", "Enterprise", "Education")
DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "March 3", "April 2", "next week")
SAFE_DOMAINS = ("example.com", "acme-corp.com", "mailhub.org", "contoso.io", "fabrikam.de")
SUSPICIOUS_DOMAINS = ("secure-login.xyz", "account-verify.co", "payments-update.net", "it-helpdesk.xyz")


def draw(seed: int, purpose: str, *keys) -> Column:
    """A non-negative 63-bit hash of (seed, purpose, keys): a reproducible random draw."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(purpose), *keys) % F.lit(1 << 62))


def pick(values, seed: int, purpose: str, *keys) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (draw(seed, purpose, *keys) % len(values) + 1).cast("int"))


def usable_templates(templates: DataFrame) -> DataFrame:
    return templates.where(in_domain(F.col("priority"), R.PRIORITIES) & in_domain(F.col("category"), R.CATEGORIES))


def route_for(pool: Column, category: Column) -> Column:
    return (F.when(pool == "critical", F.lit("human_review")).when(pool == "phishing", F.lit("security_team"))
            .otherwise(lookup(R.STANDARD_ROUTE, category)))


def fill(text: Column, values: dict[str, Column]) -> Column:
    out = text
    for k, v in values.items():
        out = F.replace(out, F.lit("{" + k + "}"), v)
    return out


def render_corpus(templates: DataFrame, n: int = 100_000, seed: int = 0, num_partitions: int | None = None) -> DataFrame:
    """``n`` labelled emails, each expanded from one usable template with its placeholders filled."""
    spark = templates.sparkSession
    pool = usable_templates(templates)
    w = Window.orderBy("template_pool", F.col("template_idx").asc_nulls_first(), "cluster_id", "subject", "body",
                       "priority", "category")
    pool = pool.withColumn("_t", (F.row_number().over(w) - 1).cast("long"))
    size = pool.count()
    ids = spark.range(n, numPartitions=num_partitions) if num_partitions else spark.range(n)
    e = ids.withColumn("_t", draw(seed, "template", "id") % F.lit(max(size, 1)))
    e = e.join(pool, "_t", "inner")
    first, last = pick(FIRST_NAMES, seed, "first", "id"), pick(LAST_NAMES, seed, "last", "id")
    values = {
        "name": pick(FIRST_NAMES, seed, "ph_name", "id"),
        "product": pick(PRODUCTS, seed, "ph_product", "id"),
        "plan": pick(PLANS, seed, "ph_plan", "id"),
        "day": pick(DAYS, seed, "ph_day", "id"),
        "amount": (draw(seed, "ph_amount", "id") % 9950 + 50).cast("string"),
        "id": (draw(seed, "ph_id", "id") % 9900 + 100).cast("string"),
    }
    e = e.withColumns({f"_v_{k}": v for k, v in values.items()})
    filled = {k: F.col(f"_v_{k}") for k in values}
    phishing = F.col("template_pool") == "phishing"
    domain = F.when(phishing, pick(SUSPICIOUS_DOMAINS, seed, "bad_domain", "id")).otherwise(
        pick(SAFE_DOMAINS, seed, "domain", "id"))
    local = F.lower(F.concat(F.substring(first, 1, 1), F.lit("."), F.regexp_replace(last, r"[^\p{L}]", "")))
    sender = F.concat(local, F.lit("@"), domain)
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")))
    email_id = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                           F.substring(h, 17, 4), F.lpad(F.hex("id"), 12, "0"))
    category = F.when(phishing, F.lit("security")).otherwise(F.col("category"))
    esc = F.col("template_pool") == "escalation"
    return e.select(
        email_id.alias("email_id"),
        fill(F.col("subject"), filled).alias("subject"),
        sender.alias("sender"),
        fill(F.col("body"), filled).alias("body"),
        "priority",
        category.alias("category"),
        route_for(F.col("template_pool"), category).alias("route"),
        (F.col("template_pool") == "critical").alias("is_business_critical"),
        phishing.alias("is_phishing"),
        "cluster_id",
        esc.alias("is_escalation"),
        F.when(esc, F.lit(1.5)).otherwise(F.lit(1.0)).alias("escalation_multiplier"),
        "template_pool",
        "template_idx",
    )


def build_eval_sets(templates: DataFrame, n_sets: int = 10_000, seed: int = 0,
                    num_partitions: int | None = None) -> DataFrame:
    """``n_sets`` shuffled ten-email sets: six standard emails of six distinct categories (the left-out category
    drawn uniformly), one critical, one phishing and both emails of one two-email cluster."""
    spark = templates.sparkSession
    std = templates.where((F.col("template_pool") == "standard") & in_domain(F.col("category"), R.CATEGORIES))
    std = std.select(F.lit("standard").alias("kind"), F.col("category").alias("grp"), "*")
    single = templates.where(F.col("template_pool").isin("critical", "phishing")).select(
        F.col("template_pool").alias("kind"), F.lit("").alias("grp"), "*")
    pairs = templates.where(F.col("template_pool") == "cluster").withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("cluster_id"))).where(F.col("_n") == 2).drop("_n")
    cl_ids = pairs.select("cluster_id").distinct().withColumn(
        "_c", (F.row_number().over(Window.orderBy("cluster_id")) - 1).cast("long"))
    cl_n = cl_ids.count()
    members = pairs.join(cl_ids, "cluster_id")
    choices = std.unionByName(single)
    tie = [F.col("template_idx").asc_nulls_first(), "subject", "body", "priority"]
    choices = choices.withColumn("_k", (F.row_number().over(Window.partitionBy("kind", "grp").orderBy(*tie)) - 1)
                                 .cast("long"))
    sizes = choices.groupBy("kind", "grp").agg(F.count(F.lit(1)).alias("_size"))

    sets = spark.range(n_sets, numPartitions=num_partitions) if num_partitions else spark.range(n_sets)
    sets = sets.withColumnRenamed("id", "set_id")
    dropped = (draw(seed, "drop", "set_id") % len(R.CATEGORIES)).cast("int")
    cats = F.array(*[F.lit(c) for c in R.CATEGORIES])
    kept = F.filter(cats, lambda c, i: i != dropped)
    slots = sets.select("set_id", F.inline(F.array_union(
        F.transform(kept, lambda c: F.struct(F.lit("standard").alias("kind"), c.alias("grp"))),
        F.array(F.struct(F.lit("critical").alias("kind"), F.lit("").alias("grp")),
                F.struct(F.lit("phishing").alias("kind"), F.lit("").alias("grp"))))))
    slots = slots.join(sizes, ["kind", "grp"], "inner")
    slots = slots.withColumn("_k", draw(seed, "pick", "set_id", "kind", "grp") % F.col("_size"))
    chosen = slots.join(choices, ["kind", "grp", "_k"], "inner")
    cols = ["set_id", "template_pool", "template_idx", "cluster_id", "priority", "category", "subject"]
    chosen = chosen.select(*cols)
    cl = sets.withColumn("_c", draw(seed, "cluster", "set_id") % F.lit(max(cl_n, 1)))
    cl = cl.join(members, "_c", "inner").select(*cols)
    rows = chosen.unionByName(cl)
    order = draw(seed, "order", "set_id", "template_pool", "template_idx", "cluster_id", "subject")
    step = F.row_number().over(Window.partitionBy("set_id").orderBy(order, "subject")).cast("long")
    return rows.select("set_id", step.alias("step"), "template_pool", "template_idx", "cluster_id", "priority",
                       "category")


def training_messages(corpus: DataFrame, system_prompt: str) -> DataFrame:
    """One chat-format row per served email: a system turn and a user turn holding the email verbatim."""
    user = F.concat(F.lit("Subject: "), F.coalesce(F.col("subject"), F.lit("")),
                    F.lit("\nFrom: "), F.coalesce(F.col("sender"), F.lit("")),
                    F.lit("\n\n"), F.coalesce(F.col("body"), F.lit("")),
                    F.lit("\n\nClassify this email: give its priority, category and route."))
    msgs = F.array(F.struct(F.lit("system").alias("role"), F.lit(system_prompt).alias("content")),
                   F.struct(F.lit("user").alias("role"), user.alias("content")))
    return corpus.select("email_id", msgs.alias("messages"), F.col("priority").alias("true_priority"),
                         F.col("category").alias("true_category"), F.col("route").alias("true_route"))


def recent_decisions(decided: DataFrame, k: int = 3, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per (episode, step): up to ``k`` answers of earlier steps (largest steps first taken, listed oldest first).

    The last ``k`` answers are first gathered per step, then a blocked scan over the steps carries the last ``k`` steps' answers,
    so a long episode is still spread over many tasks.
    """
    item = F.struct("step", "response_id", "priority", "category", "route")
    latest = F.row_number().over(Window.partitionBy("episode_id", "step").orderBy(F.desc("response_id")))
    per_step = decided.withColumn("_n", latest).where(F.col("_n") <= k).groupBy("episode_id", "step").agg(F.sort_array(F.collect_list(item)).alias("items"))
    scanned = ordered_scan(per_step, ["episode_id"], ["step"], history=F.col("items"), history_len=k,
                           block_size=block_size)
    earlier = F.flatten(F.col("history"))
    ctx = F.slice(earlier, F.greatest(F.size(earlier) - k + 1, F.lit(1)), k)
    return scanned.select("episode_id", "step", ctx.alias("context"))


def eval_prompts(decided: DataFrame, corpus: DataFrame, system_hint: str = "") -> DataFrame:
    """The prompt each answer was given, rebuilt with the episode's recent decisions, for offline replay."""
    ctx = recent_decisions(decided)
    d = decided.join(ctx, ["episode_id", "step"], "left")
    d = d.join(corpus.select("email_id", "subject", "sender", "body"), "email_id", "inner")
    lines = F.transform(F.coalesce(F.col("context"), F.array()), lambda x: F.concat(
        F.lit("- step "), x["step"].cast("string"), F.lit(": priority="), x["priority"], F.lit(", category="),
        x["category"], F.lit(", route="), x["route"]))
    prompt = F.concat(
        F.lit(system_hint), F.lit("Task: "), F.coalesce(F.col("task"), F.lit("")),
        F.lit("\nSubject: "), F.coalesce(F.col("subject"), F.lit("")),
        F.lit("\nFrom: "), F.coalesce(F.col("sender"), F.lit("")),
        F.lit("\nBody:\n"), F.coalesce(F.col("body"), F.lit("")),
        F.lit("\n\nRecent decisions in this episode:\n"),
        F.when(F.size(lines) > 0, F.array_join(lines, "\n")).otherwise(F.lit("(none)")),
        F.lit("\n\nReply with <priority>, <category> and <route> tags."))
    return d.select("response_id", "task", prompt.alias("prompt"),
                    F.size(F.coalesce(F.col("context"), F.array())).cast("int").alias("n_context"))
