"""Turn free-text model answers into triage decisions.

Three layers are tried per field, in order: an XML-style tag, a ``key: value`` line, and the earliest domain value
standing as a whole word; the field's default is the last resort.  All matching is JVM-side regular expressions,
so the extraction runs inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rubric as R
from ..functions.labels import PY_SPACE, col, is_blank, py_strip, share, sql_literal

FIELDS = ("priority", "category", "route")
DOMAINS = {"priority": R.PRIORITIES, "category": R.CATEGORIES, "route": R.ROUTES}
DEFAULTS = {"priority": R.DEFAULT_PRIORITY, "category": R.DEFAULT_CATEGORY, "route": R.DEFAULT_ROUTE}
# Extraction layers in the order they are tried.
LAYERS = ("xml", "kv", "loose", "default")

WS = f"{PY_SPACE}*"
# A word character as Python's Unicode-aware regexes see it.
WORD = r"[\p{L}\p{N}_]"


def tag_pattern(field: str) -> str:
    """First ``<field> value </field>`` in lower-cased text; the value is a non-empty run without '<'."""
    return rf"<{field}>{WS}([^<]+?){WS}</{field}>"


def kv_pattern(field: str) -> str:
    """``**Field:** value`` in lower-cased text; the value is a run of ASCII letters, '_' and spaces.

    Optional ``**`` and spaces before the field name cannot change which occurrence matches first, so the pattern
    starts at the name itself.
    """
    return rf"{field}{WS}(?:\*\*)?{WS}[:\-]{WS}(?:\*\*)?{WS}([A-Za-z_ ]+)"


def loose_pattern(field: str) -> str:
    """Earliest domain value standing as a whole word ('_', letters and digits of any script are word
    characters, so security_team never yields security)."""
    return rf"(?<!{WORD})(" + "|".join(DOMAINS[field]) + rf")(?!{WORD})"


def payload_pattern(tag: str) -> str:
    return rf"(?is)<{tag}>(.*?)</{tag}>"


def tag_value(lowered, field: str) -> Column:
    """Stripped tag value of lower-cased text; NULL when the tag is absent ('' when present but blank)."""
    raw = F.regexp_extract(col(lowered), tag_pattern(field), 1)
    return F.when(raw != "", py_strip(raw))


def payload(text, tag: str) -> Column:
    """Text between the first ``<tag>`` and the next ``</tag>`` (any case), stripped; NULL when the pair is absent."""
    t = col(text)
    return F.when(t.rlike(rf"(?is)<{tag}>.*?</{tag}>"), py_strip(F.regexp_extract(t, payload_pattern(tag), 1)))


def _layer_map(field: str, layer: str) -> Column:
    """Literal map: domain value -> (value, layer).  A lookup both checks the domain and tags the layer.

    Written as one SQL literal, so building it is one call into the JVM rather than one per entry."""
    pairs = ", ".join(f"{sql_literal(v)}, named_struct('value', {sql_literal(v)}, 'layer', {sql_literal(layer)})"
                      for v in DOMAINS[field])
    return F.expr(f"map({pairs})")


def extract_strict(responses: DataFrame, text: str = "raw_text", validate: bool = True,
                   prefix: str = "") -> DataFrame:
    """Tag-only extraction.  With ``validate`` an out-of-domain value becomes the default; without it, only a
    missing tag does (the training-time variant)."""
    low = F.lower(col(text))
    cols = {}
    for f in FIELDS:
        v = tag_value(low, f)
        if validate:
            v = F.try_element_at(_layer_map(f, "xml"), v)["value"]
        cols[prefix + f] = F.coalesce(v, F.lit(DEFAULTS[f]))
    return responses.withColumns(cols)


def extract_lenient(responses: DataFrame, text: str = "raw_text", prefix: str = "") -> DataFrame:
    """Tag, then key-value, then loose word, then default, per field; records the layer that answered.

    The layers are chained with ``coalesce`` over domain lookups, so a later layer's regular expression runs only
    when the earlier ones gave nothing usable, and each runs at most once per row.
    """
    low = F.lower(col(text))
    res = {}
    for f in FIELDS:
        res[f"_res_{f}"] = F.coalesce(
            F.try_element_at(_layer_map(f, "xml"), tag_value(low, f)),
            F.try_element_at(_layer_map(f, "kv"), py_strip(F.regexp_extract(low, kv_pattern(f), 1))),
            F.try_element_at(_layer_map(f, "loose"), F.regexp_extract(low, loose_pattern(f), 1)),
            F.struct(F.lit(DEFAULTS[f]).alias("value"), F.lit("default").alias("layer")))
    df = responses.withColumns(res)
    out = {}
    for f in FIELDS:
        out[prefix + f] = F.col(f"_res_{f}.value")
        out[f"{prefix}{f}_layer"] = F.col(f"_res_{f}.layer")
    return df.withColumns(out).drop(*res)


def parse_diagnostics(extracted: DataFrame, text: str = "raw_text", prefix: str = "") -> DataFrame:
    """Adds ``parse_ok``, ``empty_response``, ``snippet``, ``error`` and the two raw JSON payload texts.

    Expects the ``*_layer`` columns of :func:`extract_lenient`.
    """
    t = col(text)
    parse_ok = ~((F.col(f"{prefix}priority_layer") == "default") | (F.col(f"{prefix}category_layer") == "default")
                 | (F.col(f"{prefix}route_layer") == "default"))
    blank = is_blank(t)
    snippet = F.when(blank, F.lit("")).otherwise(
        F.substring(F.replace(py_strip(t), F.lit("\n"), F.lit(" ")), 1, 200))
    return extracted.withColumns({
        "parse_ok": parse_ok,
        "empty_response": blank,
        "snippet": snippet,
        "error": F.when(blank, F.lit("empty_llm_response")).when(~parse_ok, F.lit("parser_fallback")),
        "action_plan": payload(t, "action_plan"),
        "threat_report": payload(t, "threat_report"),
    })


EXTRACT_STRICT_SQL = r"""
-- Tag-only extraction (validated): first <f>value</f>, trimmed and lower-cased, else the default.
WITH t AS (
  SELECT response_id,
         lower(trim(regexp_extract(raw_text, '(?i)<priority>\s*([^<]+?)\s*</priority>', 1))) AS p,
         lower(trim(regexp_extract(raw_text, '(?i)<category>\s*([^<]+?)\s*</category>', 1))) AS c,
         lower(trim(regexp_extract(raw_text, '(?i)<route>\s*([^<]+?)\s*</route>', 1))) AS r
  FROM model_responses)
SELECT response_id,
  CASE WHEN p IN ('low','medium','high','urgent') THEN p ELSE 'low' END AS priority,
  CASE WHEN c IN ('spam','newsletter','support','sales','internal','billing','security') THEN c ELSE 'spam' END AS category,
  CASE WHEN r IN ('trash','archive','support_team','sales_team','inbox','billing_team','security_team','human_review')
       THEN r ELSE 'trash' END AS route
FROM t
"""


def layer_mix(extracted: DataFrame) -> DataFrame:
    """Per model, task and field: answers, and the share of them each extraction layer answered (tag, key-value
    line, loose word, default), to see a model's answer format drift away from the tags.

    One grouped pass per (model, task), combined map-side before the shuffle, then melted to one row per field.
    """
    aggs = [F.count(F.lit(1)).alias("n_answers")]
    for f in FIELDS:
        aggs += [share(F.col(f"{f}_layer") == layer).alias(f"_{f}_{layer}") for layer in LAYERS]
    wide = extracted.groupBy("model_name", "task").agg(*aggs)
    return wide.select("model_name", "task", "n_answers", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), *[F.col(f"_{f}_{layer}").alias(f"{layer}_share") for layer in LAYERS])
        for f in FIELDS])))
