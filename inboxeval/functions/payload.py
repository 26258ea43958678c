"""Salvage JSON from model-written payload text, and read it with Python-like truthiness.

Model payloads come fenced, wrapped in prose, single-quoted or mistyped.  Recovery mirrors a lenient Python reader:
strip, drop code-fence lines, parse strictly, else parse the span from the first '{' to the last '}'.  Values are
Spark ``VARIANT``s, so the rubric code can branch on each value's JSON type without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .labels import col, is_blank, py_strip

# A JSON string appended after the candidate text: a strict parse must see exactly [value, sentinel].
_SENTINEL = "~end-of-payload~"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _keep_last_of_repeated_keys() -> None:
    """Let the session's variant parser take a repeated key's last value, as other JSON readers do, instead of failing."""
    SparkSession.getActiveSession().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_json(text) -> Column:
    """Parse ``text`` as exactly one JSON value (double quotes only, no NaN); NULL on any failure.

    ``try_parse_json`` alone stops after the first value and ignores trailing text, so the text is wrapped as the
    first element of an array whose second element is a sentinel: trailing text either breaks the parse or
    displaces the sentinel.  An object that repeats a key, at any depth, has the key's last value.
    """
    _keep_last_of_repeated_keys()

    def checked(wrapped):
        ok = ((F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2)
              & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)))
        return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))

    return _once(F.try_parse_json(F.concat(F.lit("["), col(text), F.lit(f',"{_SENTINEL}"]'))), checked)


def _drop_fence_lines(text: Column) -> Column:
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda ln: ~py_strip(ln).startswith("```"))
    return F.array_join(kept, "\n")


def brace_span(text) -> Column:
    """Text from the first '{' to the last '}', or NULL when there is no such span."""
    t = col(text)
    first = F.instr(t, "{")
    back = F.instr(F.reverse(t), "}")
    last = F.length(t) - back + 1
    return F.when((first > 0) & (back > 0) & (last > first), F.substring(t, first, last - first + 1))


def recover_json(text) -> Column:
    """The JSON value salvaged from ``text`` as a VARIANT; NULL for blank or unrecoverable text."""
    t = py_strip(col(text))
    cleaned = F.when(t.startswith("```"), _drop_fence_lines(t)).otherwise(t)
    salvaged = _once(cleaned, lambda c: F.coalesce(strict_json(c), _once(brace_span(c), lambda b: F.when(b != c, strict_json(b)))))
    return F.when(~is_blank(col(text)), salvaged)


def is_object(v) -> Column:
    return F.schema_of_variant(col(v)).startswith("OBJECT")


# --- SQL fragments over a VARIANT expression, for rubric code written with higher-order functions. -----------

NUMERIC_TYPES = "('BIGINT','INT','SMALLINT','TINYINT','DOUBLE','FLOAT')"


def sql_type(x: str) -> str:
    return f"schema_of_variant({x})"


def sql_is_number(x: str) -> str:
    return f"({sql_type(x)} IN {NUMERIC_TYPES} OR {sql_type(x)} LIKE 'DECIMAL%')"


def sql_truthy(x: str) -> str:
    """Python truthiness of a (possibly missing) JSON value: missing, null, false, 0, '', [] and {} are false."""
    return (f"(CASE WHEN {x} IS NULL OR is_variant_null({x}) THEN false "
            f"WHEN {sql_type(x)} = 'BOOLEAN' THEN variant_get({x}, '$', 'boolean') "
            f"WHEN {sql_type(x)} = 'STRING' THEN length(variant_get({x}, '$', 'string')) > 0 "
            f"WHEN {sql_type(x)} LIKE 'ARRAY%' THEN json_array_length(to_json({x})) > 0 "
            f"WHEN {sql_type(x)} LIKE 'OBJECT%' THEN {sql_type(x)} != 'OBJECT<>' "
            f"WHEN {sql_is_number(x)} THEN variant_get({x}, '$', 'double') != 0 "
            f"ELSE true END)")


def sql_pystr_lower(x: str, missing: str = "''") -> str:
    """``str(value).lower()`` of a JSON value as Python would print it; ``missing`` when the key is absent.

    Nested values print as compact JSON rather than Python's repr.
    """
    return (f"(CASE WHEN {x} IS NULL THEN {missing} "
            f"WHEN is_variant_null({x}) THEN 'none' "
            f"WHEN {sql_type(x)} = 'STRING' THEN lower(variant_get({x}, '$', 'string')) "
            f"WHEN {sql_type(x)} = 'BOOLEAN' THEN IF(variant_get({x}, '$', 'boolean'), 'true', 'false') "
            f"ELSE lower(to_json({x})) END)")


def sql_first_truthy(base: str, keys) -> str:
    """The first of ``base.key`` that is truthy (Python ``a or b or c``); NULL when none is."""
    parts = " ".join(f"WHEN {sql_truthy(f'variant_get({base}, {chr(39)}$.{k}{chr(39)})')} "
                     f"THEN variant_get({base}, '$.{k}')" for k in keys)
    return f"(CASE {parts} END)"


def sql_list(x: str) -> str:
    """The JSON array at ``x`` as ARRAY<VARIANT>; NULL when ``x`` is not an array."""
    return f"(CASE WHEN {sql_type(x)} LIKE 'ARRAY%' THEN variant_get({x}, '$', 'array<variant>') END)"
