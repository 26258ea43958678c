"""Turn both step logs into OpenTelemetry traces, one per episode.

Ids come from content, so a rerun gives the same ones and no task has to know another's.  A trace id is a digest of its episode.
The span of an episode has a hash of the episode as its id, with the first bit set, so its children know their parent without
a join.  Every other span id is 55 bits of a hash of the logged row and its number among the rows that share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_COLUMNS = ("trace_id", "span_id", "parent_span_id", "episode_id", "kind", "email_id", "start_time", "end_time", "status")
_VALUE = "struct<stringValue:string,intValue:string,doubleValue:double,boolValue:boolean>"
_FIRST_BIT = -2 ** 63
# Span kinds and status codes of the OpenTelemetry protocol.
_INTERNAL, _CLIENT, _ERROR = 1, 3, 2


def _attributes(**named: tuple[str, Column]) -> Column:
    """Attributes with a value, as the protocol writes them; each is given as ``name=(type of value, column)``."""
    pairs = [F.struct(F.lit(name).alias("key"), F.struct(*(
        (c.cast("string") if k == "intValue" else c).alias(k) if k == kind else F.lit(None).alias(k)
        for k in ("stringValue", "intValue", "doubleValue", "boolValue"))).cast(_VALUE).alias("value"))
        for name, (kind, c) in named.items()]
    return F.filter(F.array(*pairs), lambda a: F.coalesce(*(
        a["value"][k].cast("string") for k in ("stringValue", "intValue", "doubleValue", "boolValue"))).isNotNull())


def _hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def _episode_span(episode: str) -> Column:
    return _hex(F.xxhash64(episode).bitwiseOR(F.lit(_FIRST_BIT)))


def usable(episode: str) -> Column:
    """Whether a row can be placed in a trace: it names an episode and has a readable time."""
    return F.col(episode).isNotNull() & F.try_to_timestamp("logged_at").isNotNull()


def _events(log: DataFrame, kind: str, episode: str, took_ms: Column, error: Column, attributes: Column) -> DataFrame:
    end = F.try_to_timestamp("logged_at")
    content = F.to_json(F.struct(F.lit(kind), *(c for c in log.columns if c != "dt")))
    return log.where(usable(episode)).select(
        F.shiftrightunsigned(F.xxhash64(content), 9).alias("hash"), F.struct(
            F.md5(content).alias("content"), F.col(episode).alias("episode_id"), F.lit(kind).alias("kind"), "email_id",
            F.timestamp_micros(F.unix_micros(end) - F.round(F.coalesce(took_ms, F.lit(0.0)) * 1000).cast("long")).alias("start_time"),
            end.alias("end_time"), F.when(error.isNotNull(), "ERROR").otherwise("UNSET").alias("status"),
            attributes.alias("attributes")).alias("event"))


def step_spans(env: DataFrame, client: DataFrame) -> DataFrame:
    """A ``decision`` per client row and a ``grading`` per env row; rows that agree in every column but ``dt`` are one.

    Rows are brought together by their hash, which leaves groups of one: copies of a row are dropped before the shuffle.
    """
    decisions = _events(client, "decision", "session_id", F.col("llm_latency_ms"), F.col("error"), _attributes(**{
        "gen_ai.operation.name": ("stringValue", F.lit("chat")), "gen_ai.request.model": ("stringValue", F.col("model_name")),
        "gen_ai.conversation.id": ("stringValue", F.col("session_id")), "error.type": ("stringValue", F.col("error")),
        "triage.task": ("stringValue", F.col("task")), "triage.step": ("intValue", F.col("step")),
        "triage.email_id": ("stringValue", F.col("email_id")), "triage.priority": ("stringValue", F.col("predicted_priority")),
        "triage.category": ("stringValue", F.col("predicted_category")), "triage.route": ("stringValue", F.col("predicted_route")),
        "triage.task_reward": ("doubleValue", F.col("task_reward"))}))
    gradings = _events(env, "grading", "episode_id", F.lit(0.0), F.lit(None), _attributes(**{
        "gen_ai.conversation.id": ("stringValue", F.col("episode_id")),
        "gen_ai.evaluation.name": ("stringValue", F.lit("email triage")),
        "gen_ai.evaluation.score.value": ("doubleValue", F.col("shaped_reward")),
        "gen_ai.evaluation.score.label": ("stringValue", F.when(F.col("is_perfect"), "perfect").when(~F.col("is_perfect"), "flawed")),
        "triage.step": ("intValue", F.col("step")), "triage.email_id": ("stringValue", F.col("email_id"))}))
    same_hash = decisions.unionByName(gradings).groupBy("hash").agg(F.sort_array(F.collect_set("event")).alias("events"))
    numbered = same_hash.select("hash", F.posexplode("events").alias("at", "event"))
    return numbered.select(
        F.md5("event.episode_id").alias("trace_id"), _hex(F.shiftleft("hash", 8) + F.col("at") + 1).alias("span_id"),
        _episode_span("event.episode_id").alias("parent_span_id"), *(f"event.{c}" for c in (*SPAN_COLUMNS[3:], "attributes")))


def episode_spans(steps: DataFrame) -> DataFrame:
    """One span per trace, around all of its steps; failed if any decision has."""
    episodes = steps.groupBy("trace_id", "episode_id").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.min("status").alias("status"))
    return episodes.select(
        "trace_id", _episode_span("episode_id").alias("span_id"), F.lit(None).cast("string").alias("parent_span_id"),
        "episode_id", F.lit("episode").alias("kind"), F.lit(None).cast("string").alias("email_id"), "start_time", "end_time",
        "status", _attributes(**{"gen_ai.operation.name": ("stringValue", F.lit("invoke_agent")),
                                 "gen_ai.conversation.id": ("stringValue", F.col("episode_id"))}).alias("attributes"))


def otlp_lines(spans: DataFrame, service: str) -> DataFrame:
    """Each span as a line of OTLP JSON, with the UTC day on which it starts.  A line holds one span, however long its trace."""
    def nanos(c: str) -> Column:
        return F.concat(F.unix_micros(c).cast("string"), F.lit("000"))

    span = F.struct(
        F.col("trace_id").alias("traceId"), F.col("span_id").alias("spanId"), F.col("parent_span_id").alias("parentSpanId"),
        F.col("kind").alias("name"), F.when(F.col("kind") == "decision", _CLIENT).otherwise(_INTERNAL).alias("kind"),
        nanos("start_time").alias("startTimeUnixNano"), nanos("end_time").alias("endTimeUnixNano"), "attributes",
        F.when(F.col("status") == "ERROR", F.struct(F.lit(_ERROR).alias("code"))).alias("status"))
    scope = F.struct(F.struct(F.lit("inboxeval").alias("name")).alias("scope"), F.array(span).alias("spans"))
    resource = F.struct(_attributes(**{"service.name": ("stringValue", F.lit(service))}).alias("attributes"))
    line = F.struct(F.array(F.struct(resource.alias("resource"), F.array(scope).alias("scopeSpans"))).alias("resourceSpans"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("start_time") / 86400).cast("int"))
    return spans.select(F.to_json(line).alias("value"), day.alias("dt"))
