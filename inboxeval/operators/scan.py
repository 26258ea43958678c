"""Running aggregates along an ordered group that stay balanced when one group is huge.

A plain ``Window.partitionBy(key)`` puts each group in one task, so one long episode (say a third of all rows)
would be sorted and scanned by one executor.  Here each group is cut into blocks of consecutive ``block_col``
values (the first order column, e.g. ``step``):

1. the data is hash-partitioned once on (group, block) and each block is scanned with ordinary windows;
2. the last row of each block carries the block's totals: a tiny table of one row per block;
3. a window over that block table (ordered by block) gives each block the totals of all blocks before it;
4. the carries are joined back on (group, block) and combined with the in-block running values.

Only decomposable aggregates are supported: running sums, maxima, minima, the position of the latest row meeting a
condition, and the last ``k`` rows before the current one.  Position ``pos`` counts rows from 1 in each group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                 sums: Mapping[str, Column] = None, maxes: Mapping[str, Column] = None,
                 mins: Mapping[str, Column] = None, last_pos: Mapping[str, Column] = None,
                 history: Column = None, history_len: int = 0, dedupe: bool = False,
                 block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Adds ``pos`` and one column per requested running aggregate (current row included), plus ``history``:
    the struct ``history`` of up to ``history_len`` previous rows, oldest first.

    ``order[0]`` must be an integral column; rows are ordered by ``order`` (NULLs first) within ``keys``.
    With ``dedupe`` exact repeated rows are kept once; it reuses the scan's partitioning, so it costs no shuffle.
    """
    sums, maxes, mins, last_pos = dict(sums or {}), dict(maxes or {}), dict(mins or {}), dict(last_pos or {})
    keys, order = list(keys), list(order)
    blk = F.floor(F.col(order[0]) / F.lit(block_size))
    # Group and block as struct keys: struct equality is null-safe, so the carry join below is a plain equi-join on
    # ``_g`` and reuses this partitioning; only the one-row-per-block carries are shuffled to meet it.
    d = df.withColumn("_blk", blk).withColumn("_gk", F.struct(*[F.col(k) for k in keys]))
    d = d.withColumn("_g", F.struct("_gk", "_blk")).repartition("_g")
    if dedupe:
        d = d.dropDuplicates()
    wl = Window.partitionBy("_g").orderBy(*order)
    run = wl.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("_g")
    local = {"_lrn": F.row_number().over(wl), "_bn": F.count(F.lit(1)).over(whole)}
    for n, c in sums.items():
        local[f"_ls_{n}"] = F.coalesce(F.sum(c).over(run), F.lit(0))
    for n, c in maxes.items():
        local[f"_lx_{n}"] = F.max(c).over(run)
    for n, c in mins.items():
        local[f"_lm_{n}"] = F.min(c).over(run)
    if history is not None and history_len > 0:
        local["_lh"] = F.collect_list(history).over(wl.rowsBetween(-history_len, -1))
        local["_lt"] = F.collect_list(history).over(wl.rowsBetween(-(history_len - 1), 0))
    d = d.withColumns(local)
    if last_pos:
        d = d.withColumns({f"_lp_{n}": F.max(F.when(c, F.col("_lrn"))).over(run) for n, c in last_pos.items()})

    # One row per block: its running values at its last row are the block totals.
    carry_cols = (["_bn"] + [f"_ls_{n}" for n in sums] + [f"_lx_{n}" for n in maxes] + [f"_lm_{n}" for n in mins]
                  + [f"_lp_{n}" for n in last_pos] + (["_lt"] if "_lt" in d.columns else []))
    blocks = d.where(F.col("_lrn") == F.col("_bn")).select("_g", "_gk", "_blk", *carry_cols)
    before = Window.partitionBy("_gk").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    c = {"_c_n": F.coalesce(F.sum("_bn").over(before), F.lit(0))}
    for n in sums:
        c[f"_c_s_{n}"] = F.coalesce(F.sum(f"_ls_{n}").over(before), F.lit(0))
    for n in maxes:
        c[f"_c_x_{n}"] = F.max(f"_lx_{n}").over(before)
    for n in mins:
        c[f"_c_m_{n}"] = F.min(f"_lm_{n}").over(before)
    if "_lt" in carry_cols:
        prev_blocks = Window.partitionBy("_gk").orderBy("_blk").rowsBetween(-history_len, -1)
        c["_c_h"] = F.flatten(F.collect_list("_lt").over(prev_blocks))
    blocks = blocks.withColumns(c)
    if last_pos:
        blocks = blocks.withColumns({f"_g_lp_{n}": F.col("_c_n") + F.col(f"_lp_{n}") for n in last_pos})
        blocks = blocks.withColumns({f"_c_p_{n}": F.max(f"_g_lp_{n}").over(before) for n in last_pos})
    carries = blocks.select("_g", *[x for x in blocks.columns if x.startswith("_c_")])
    out = d.join(carries, "_g", "inner")
    res = {"pos": F.col("_c_n") + F.col("_lrn")}
    for n in sums:
        res[n] = F.col(f"_c_s_{n}") + F.col(f"_ls_{n}")
    for n in maxes:
        res[n] = F.greatest(F.col(f"_c_x_{n}"), F.col(f"_lx_{n}"))
    for n in mins:
        res[n] = F.least(F.col(f"_c_m_{n}"), F.col(f"_lm_{n}"))
    for n in last_pos:
        res[n] = F.greatest(F.col(f"_c_p_{n}"), F.col("_c_n") + F.col(f"_lp_{n}"))
    if "_lt" in carry_cols:
        both = F.concat(F.coalesce(F.col("_c_h"), F.filter(F.col("_lh"), lambda x: F.lit(False))), F.col("_lh"))
        res["history"] = F.slice(both, F.greatest(F.size(both) - history_len + 1, F.lit(1)), history_len)
    out = out.withColumns(res)
    return out.select(*df.columns, *res)
