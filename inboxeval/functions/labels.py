"""Label handling: normalisation, domain tests and literal lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rubric as R

# White space as Python's str.isspace() sees it, spelled out so no Unicode-class regex mode is needed.
PY_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Strip leading and trailing white space the way Python's ``str.strip()`` does."""
    return F.regexp_replace(col(c), rf"^{PY_SPACE}+|{PY_SPACE}+$", "")


def norm_label(c) -> Column:
    """Stripped and lower-cased, as predictions (and some truths) are compared."""
    return F.lower(py_strip(c))


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text."""
    return col(c).isNull() | col(c).rlike(rf"^{PY_SPACE}*$")


def in_domain(c, values: Sequence[str]) -> Column:
    """True when the value is exactly one of ``values``; NULL input gives false."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def sql_literal(v) -> str:
    """A string, float or integer as a SQL literal of the type ``F.lit`` would give it (double, bigint, string)."""
    if isinstance(v, bool) or v is None:
        raise TypeError(f"no literal for {v!r}")
    if isinstance(v, float):
        return f"CAST('{v!r}' AS DOUBLE)"
    if isinstance(v, int):
        return f"{v}L" if not -2**31 <= v < 2**31 else str(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_map(mapping: Mapping) -> Column:
    """A literal MAP column.  Tuple keys become 'a>b' strings (see ``pair_key``).

    Written as one SQL literal, so building it is one call into the JVM rather than one per entry."""
    pairs = []
    for k, v in mapping.items():
        key = ">".join(k) if isinstance(k, tuple) else k
        pairs.append(f"{sql_literal(key)}, {sql_literal(v)}")
    return F.expr(f"map({', '.join(pairs)})")


def pair_key(a, b) -> Column:
    return F.concat(col(a), F.lit(">"), col(b))


def lookup(mapping: Mapping, key: Column, default=None) -> Column:
    """Map lookup that yields ``default`` for a missing or NULL key (never raises under ANSI)."""
    got = F.try_element_at(literal_map(mapping), key)
    return got if default is None else F.coalesce(got, F.lit(default))


def sender_is_suspicious(sender) -> Column:
    """Sender has an '@' and the text after its last '@' ends with a suspicious suffix (case-sensitive)."""
    s = col(sender)
    domain = F.substring_index(s, "@", -1)
    ends = None
    for suf in R.SUSPICIOUS_SUFFIXES:
        e = domain.endswith(suf)
        ends = e if ends is None else (ends | e)
    return F.coalesce(s.contains("@") & ends, F.lit(False))


def true_or_false(c) -> Column:
    """NULL read as false."""
    return F.coalesce(col(c), F.lit(False))


def share(cond: Column) -> Column:
    """Share of rows where ``cond`` holds (NULL counts as not holding), as a double; NULL on no rows."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def round_half_up(c, places: int) -> Column:
    """Round half away from zero, at ``places`` decimals (Spark's ``round``)."""
    return F.round(col(c), places)
