"""Quality rules: text statistics and a robust multivariate outlier test, with DataFrame functions only.

``text_statistics`` counts words, symbols, repeated lines and repeated word windows of whole texts.  ``typical`` then
looks for documents whose statistics are out of line with those of their own language and source.  Each such group
gets a minimum-covariance-determinant estimate: concentration steps keep the half of the documents that lies nearest, and
take mean and covariance from it alone, until the determinants no longer fall.  They start from the medians and from
several documents drawn by a hash, and the start that ends with the least determinant counts.  So junk can make up
almost half of a group.  The final estimate is that of all documents within ``INNER`` of this one.  A document is rejected
where its Mahalanobis distance is beyond ``CUTOFF``.

The estimates are grouped sums and approximate quantiles, so a group that holds most of the corpus is summed in all
tasks.  Every step writes its estimates (a row per group) to the shared folder.

Defined results: words are runs of characters other than ASCII white space.  A null text has no words.  Null languages
and sources are groups of their own.  Documents that fail the base rules are no part of the estimates.  Documents without
words, or in a group where all fail, get no distance and count as typical.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxeval.session import stage

WINDOW_WORDS = 3
DRAWN_STARTS = 7
KEPT_SHARE = 0.5
# Concentration ends when a step lowers the logarithms of all determinants together by less than this.
SETTLED = 0.01
# Squared distances of four normal values: the median, and bounds that one in forty and one in a million exceed.
MEDIAN, INNER, CUTOFF = 3.357, 11.14, 33.4
# Spread (standard deviation) that is natural in each transformed statistic, and the rows it counts for.
NATURAL, NATURAL_ROWS = (0.1, 0.1, 0.1, 0.15), 50
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BLANK = r"[\x20\x09-\x0D]+"


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text and with ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words`` (words in windows that occur again)."""
    kept = [F.col(c) for c in docs.columns if c != text and c not in _COUNTS]
    split = docs.select(
        *kept,
        F.filter(F.split(F.coalesce(text, F.lit("")), _BLANK), lambda w: w != "").alias("_words"),
        F.coalesce(F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")), F.lit(0)).alias("_symbols"),
        F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    hashed = split.withColumn("_windows", F.expr(f"""slice(
        transform(_words, (w, i) -> xxhash64({', '.join(f'get(_words, i + {k})' for k in range(WINDOW_WORDS))})),
        1, greatest(size(_words) - {WINDOW_WORDS - 1}, 0))"""))
    # Windows with their places, in order of their hashes; only for texts that repeat any.
    ordered = hashed.withColumn("_windows", F.expr("""if(size(array_distinct(_windows)) < size(_windows),
        sort_array(transform(_windows, (h, i) -> struct(h as h, i as i))), null)"""))
    again = F.expr("""filter(_windows, (x, k) -> x.h = get(_windows, k - 1).h or x.h = get(_windows, k + 1).h)""")
    covered = F.array_distinct(F.flatten(F.transform(
        again, lambda x: F.array(*(x["i"] + k for k in range(WINDOW_WORDS))))))
    return ordered.select(
        *kept, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_windows").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"))


def _vector() -> list[Column]:
    """Statistics transformed so that those of ordinary texts are spread evenly about their middle."""
    words = F.col("n_words")
    return [F.log(F.col("word_chars") / words), F.sqrt(F.col("n_symbols") / F.col("word_chars")),
            F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]


_DIMS = range(len(NATURAL))


def _factor(sums: DataFrame) -> DataFrame:
    """Per group and start the mean ``m`` and the lower triangular factor ``l`` of the covariance matrix."""
    n = F.col("n")
    out = sums.select("group", "start", "n", *(F.col(f"s{i}").alias(f"m{i}") for i in _DIMS), *(
        ((n * (F.col(f"s{i}{j}") - F.col(f"s{i}") * F.col(f"s{j}"))
          + (NATURAL_ROWS * NATURAL[i] ** 2 if i == j else 0)) / (n + NATURAL_ROWS)
         + (NATURAL[i] ** 2 / 4 if i == j else 0)).alias(f"c{i}{j}") for i in _DIMS for j in range(i + 1)))
    for i in _DIMS:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return out.select("group", "start", *(f"m{i}" for i in _DIMS), *(f"l{i}{j}" for i in _DIMS for j in range(i + 1)))


def _distances(points: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
    """``points`` with their squared Mahalanobis distance ``d2`` from each estimate of their group."""
    near = points.join(estimates, "group", how)
    for i in _DIMS:  # solves l z = x - m
        known = sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        near = near.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - known) / F.col(f"l{i}{i}"))
    return near.select(*points.columns, "start", sum((F.col(f"z{i}") ** 2 for i in _DIMS), F.lit(0.0)).alias("d2"))


def _quantile(near: DataFrame, share: float) -> DataFrame:
    return near.groupBy("group", "start").agg(F.percentile_approx("d2", share, 2000).alias("within"))


def _starts(points: DataFrame) -> DataFrame:
    """First estimates of each group: its medians and some of its rows as centres, all with the spread of its quartiles."""
    row = F.struct(*(f"x{i}" for i in _DIMS))
    middle = points.groupBy("group").agg(
        *(F.percentile_approx(f"x{i}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 2000).alias(f"q{i}") for i in _DIMS),
        *(F.min(F.struct(F.xxhash64(F.lit(k), row), row.alias("at")))["at"].alias(f"r{k}") for k in range(DRAWN_STARTS)))
    centres = F.array(F.struct(*(F.col(f"q{i}")[1].alias(f"x{i}") for i in _DIMS)),
                      *(F.col(f"r{k}") for k in range(DRAWN_STARTS)))
    return middle.select("*", F.posexplode(centres).alias("start", "at")).select(
        "group", "start", *(F.col(f"at.x{i}").alias(f"m{i}") for i in _DIMS), *(
            (F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(NATURAL[i])) if i == j else F.lit(0.0))
            .alias(f"l{i}{j}") for i in _DIMS for j in range(i + 1)))


def _scaled(near: DataFrame) -> DataFrame:
    """``near`` with ``d2`` in proportion to its median, as the nearest rows alone understate the spread."""
    scale = _quantile(near, 0.5).select("group", "start", F.greatest(F.col("within") / MEDIAN, F.lit(1.0)).alias("scale"))
    return near.join(scale, ["group", "start"]).withColumn("d2", F.col("d2") / F.col("scale")).drop("scale")


def _estimate(core: DataFrame) -> DataFrame:
    return _factor(core.groupBy("group", "start").agg(
        F.count("*").alias("n"), *(F.avg(f"x{i}").alias(f"s{i}") for i in _DIMS),
        *(F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i in _DIMS for j in range(i + 1))))


def _concentrate(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates from the rows that lie nearest to the given ones."""
    near = _distances(points, estimates)
    return _estimate(near.join(_quantile(near, KEPT_SHARE), ["group", "start"]).where("d2 <= within"))


def typical(stats: DataFrame, by: tuple[str, ...] = ("lang", "source"), cutoff: float = CUTOFF) -> DataFrame:
    """``stats`` (as ``text_statistics`` gives them, and with ``base_failed``) with the squared ``distance`` and whether
    it is ``typical``."""
    columns = [c for c in stats.columns if c not in ("distance", "typical")]
    rows = stats.select(*columns, F.struct(*by).alias("group"), *(
        F.when(F.col("n_words") > 0, x).alias(f"x{i}") for i, x in enumerate(_vector())))
    points = stage(rows.where("n_words > 0 and not base_failed").select("group", *(f"x{i}" for i in _DIMS)),
                   "quality-points")
    size = sum(F.log(f"l{i}{i}") for i in _DIMS)  # half the logarithm of the determinant
    estimates, last, now = stage(_starts(points), "quality-estimates"), math.inf, math.inf
    while last == math.inf or now < last - SETTLED:
        estimates = stage(_concentrate(points, estimates), "quality-estimates")
        last, now = now, estimates.agg(F.sum(2 * size)).first()[0] or 0.0
    best = estimates.groupBy("group").agg(F.min_by(F.struct(*estimates.columns[1:]), F.struct(size, "start")).alias("e"))
    best = stage(best.select("group", "e.*"), "quality-estimates")
    inner = _scaled(_distances(points, best)).where(F.col("d2") <= INNER)
    final = stage(_estimate(inner), "quality-estimates")
    return (_distances(rows, final, "left").select(*columns, F.col("d2").alias("distance"))
            .withColumn("typical", F.coalesce(F.col("distance") <= cutoff, F.lit(True))))


def judge(docs: DataFrame, text: str = "text", by: tuple[str, ...] = ("lang", "source"),
          least_words: int = 50) -> DataFrame:
    """``docs`` without its text, with the statistics, ``base_failed`` (too short, or half of it repeated), the
    ``distance`` from its group and ``kept``: neither failed nor an outlier."""
    stats = stage(text_statistics(docs, text), "quality-statistics")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = typical(stats.drop("base_failed", "kept").withColumn("base_failed", failed), by)
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("typical")).drop("typical")
