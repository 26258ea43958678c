"""The prefix trie of conversations that begin with turns of other ones, without building their texts.

A conversation is a sequence of turns.  A rebuilt one takes its first turns from a base conversation, and goes on with
its own turns after as many.  Each sequence of first turns that occurs is a node of the trie.

Turns are sorted and scanned once, in ranges of equal size whatever the length of a conversation.  The scan gives every
prefix a fingerprint: the product, in order, of its turns in a monoid of (length, polynomial) pairs over two lanes of 61 bits.
Products combine, so that of a rebuilt prefix follows from the base's head, the own prefix and the part of it that is left
out.  Prefixes are grouped by fingerprint, and each group checks that all its members refer to the same last turn and to
the same shorter prefix.  Were that ever untrue, the job would stop with an error.

Sums over subtrees need no walk up the levels.  A node belongs to its member with the least id, and whatever is summed for
that conversation counts for all nodes on its way.

Defined results: turns are ordered by ``turn``, null first, and equal ones by role and content.  Null roles and texts are
empty.  Repeated rows are repeated turns.  Rows without a conversation id belong to no conversation.  An empty table has no
nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxeval.operators.scan import ordered_scan
from inboxeval.session import stage

LONGEST_HEAD = 8
FAMILY = 5                       # conversations that share a base: the first of them
NODE = ["depth", "f0", "f1"]     # depth and fingerprint
_PRIME = (1 << 61) - 1
_BASES = (0x1A2B3C4D5E6F7081, 0x0F1E2D3C4B5A6978)


def _reduced(x: np.ndarray) -> np.ndarray:
    x = (x & np.uint64(_PRIME)) + (x >> np.uint64(61))
    return np.where(x >= _PRIME, x - np.uint64(_PRIME), x)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo 2^61 - 1 of numbers below it."""
    low, half = np.uint64((1 << 31) - 1), np.uint64(31)
    a1, a0, b1, b0 = a >> half, a & low, b >> half, b & low
    middle = a0 * b1 + a1 * b0
    return _reduced(a1 * b1 * np.uint64(2) + (middle >> np.uint64(30))
                    + ((middle & np.uint64((1 << 30) - 1)) << half) + a0 * b0)


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    out, square, left = np.ones(len(exponents), np.uint64), base, exponents.astype(np.uint64)
    while left.any():
        out = np.where(left & np.uint64(1), _times(out, np.uint64(square)), out)
        square, left = square * square % _PRIME, left >> np.uint64(1)
    return out


def _column(batch: pa.RecordBatch, name: str, dtype=np.uint64) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy().astype(dtype)


def _longs(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({n: pa.array(v.astype(np.int64)) for n, v in columns.items()})


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position and prefix product of sorted turns, counted from where a conversation begins in this range."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = _column(batch, "conv_id", np.int64)
        new = np.append(True, np.diff(conv) != 0)
        start = np.maximum.accumulate(np.where(new, np.arange(len(conv)), 0))
        goes_on = (conv == last[0]) & (start == 0) if last else np.zeros(len(conv), bool)
        before = np.arange(len(conv)) - start + np.where(goes_on, last[1] if last else 0, 0)
        out = {"conv_id": conv, "pos": before + 1}
        for lane, base in enumerate(_BASES):
            term = _times(_reduced(_column(batch, f"t{lane}", np.int64).view(np.uint64)), _power(base, before))
            sums = []
            for part in (term & np.uint64(0xFFFFFFFF), term >> np.uint64(32)):
                total = np.append(np.uint64(0), np.cumsum(part))
                sums.append(total[1:] - total[start])
            product = _reduced(_times(sums[1], np.uint64(1 << 32)) + _reduced(sums[0]))
            out[f"s{lane}"] = _reduced(product + np.where(goes_on, np.uint64(last[2 + lane] if last else 0), np.uint64(0)))
            out[f"t{lane}"] = _column(batch, f"t{lane}", np.int64)
        out["n_bytes"] = _column(batch, "n_bytes", np.int64)
        last = tuple(int(out[c][-1]) for c in ("conv_id", "pos", "s0", "s1"))
        yield _longs(out)


def _continuations(scanned: DataFrame) -> dict[int, tuple]:
    """For each range that begins within a conversation: its id, and the length and product of what came before.

    This gathers one row per range, however many turns there are.
    """
    ranges = scanned.groupBy("range").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "pos", "s0", "s1")).alias("last")).collect()
    found, before = {}, None
    for r in sorted(ranges):
        last = tuple(r["last"])
        if before and before[0] == r["first"]:
            found[r["range"]] = before
            if last[0] == before[0]:
                last = (last[0], before[1] + last[1], *(
                    (b + pow(base, before[1], _PRIME) * s) % _PRIME for b, s, base in zip(before[2:], last[2:], _BASES)))
        before = last
    return found


def _whole(continuations: dict[int, tuple]):
    """Positions and products counted from where conversations really begin."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {n: _column(batch, n, np.int64) for n in batch.schema.names}
            for at in set(np.unique(out["range"]).tolist()) & continuations.keys():
                conv, length, *products = continuations[at]
                rows = np.flatnonzero((out["range"] == at) & (out["conv_id"] == conv))
                out["pos"][rows] += length
                for lane, base in enumerate(_BASES):
                    moved = _times(out[f"s{lane}"][rows].astype(np.uint64), np.uint64(pow(base, length, _PRIME)))
                    out[f"s{lane}"][rows] = _reduced(moved + np.uint64(products[lane])).astype(np.int64)
            yield _longs({n: v for n, v in out.items() if n != "range"})
    return add


def turn_products(conversations: DataFrame) -> DataFrame:
    """Every turn's place in its conversation (``pos``, from 1), the product ``s0``, ``s1`` of all turns up to it, its
    reference ``t0``, ``t1`` and the bytes of its text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turns = (conversations.where("conv_id is not null")
             .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), digest.alias("digest"),
                     F.octet_length(text).cast("long").alias("n_bytes")))
    order = ["conv_id", "turn", "role", "digest"]
    half = [F.conv(F.substring("digest", at, 15), 16, 10).cast("long").alias(f"t{lane}") for lane, at in ((0, 1), (1, 17))]
    scanned = stage(turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", *half, "n_bytes")
                    .mapInArrow(_scan, "conv_id long, pos long, s0 long, t0 long, s1 long, t1 long, n_bytes long")
                    .withColumn("range", F.spark_partition_id().cast("long")), "prefix-products")
    return scanned.mapInArrow(_whole(_continuations(scanned)), scanned.drop("range").schema)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products of rebuilt prefixes that go beyond the head: head x (own prefix without its first ``h`` turns)."""
    for batch in batches:
        c = {n: _column(batch, n, np.int64) for n in batch.schema.names}
        out = {"conv_id": c["conv_id"], "depth": c["pos"] - c["h"] + c["n_head"], "n_bytes": c["n_bytes"], "t": c["t0"],
               "ends": (c["pos"] == c["n_turns"])}
        for lane, base in enumerate(_BASES):
            own, left, head, turn = (c[f"{n}{lane}"].astype(np.uint64) for n in ("s", "left", "head", "t"))
            inverse = pow(base, -1, _PRIME)
            shift = _power(inverse, c["h"] - c["n_head"])
            out[f"f{lane}"] = _reduced(head + _times(_reduced(own + np.uint64(_PRIME) - left), shift))
            term = _times(_reduced(turn), _power(base, out["depth"] - 1))
            out[f"p{lane}"] = _reduced(out[f"f{lane}"] + np.uint64(_PRIME) - term)
        yield _longs(out)


def head_length(conv_id: Column) -> Column:
    """How many first turns a conversation takes from its base."""
    return (F.crc32(conv_id.cast("string")) % (LONGEST_HEAD + 1)).cast("long")


def memberships(conversations: DataFrame) -> DataFrame:
    """A row for each rebuilt conversation and each of its prefixes, the empty one included.

    ``f0``, ``f1`` is the prefix's fingerprint and ``p0``, ``p1`` that of the one before, ``t`` refers to its last turn, and
    ``ends`` marks the whole conversation.
    """
    turns = turn_products(conversations)
    first = F.when(F.col("pos") <= LONGEST_HEAD, F.struct("pos", "s0", "s1", "t0", "n_bytes"))
    heads = stage(turns.groupBy("conv_id").agg(F.max("pos").alias("n_turns"), F.sort_array(F.collect_list(first)).alias("own")),
                  "prefix-heads")
    base = heads.select(F.col("conv_id").alias("base"), F.col("own").alias("head"))
    rebuilt = (heads.withColumn("h", head_length(F.col("conv_id")))
               .withColumn("base", F.col("conv_id") - F.col("conv_id") % FAMILY).join(base, "base", "left")
               .withColumn("head", F.expr("slice(coalesce(head, array()), 1, cast(h as int))")))
    nothing = F.lit(0).cast("long")

    def product(turns: str, lane: int, length) -> Column:
        return F.coalesce(F.get(turns, length.cast("int") - 1)[f"s{lane}"], nothing)

    plan = rebuilt.select(
        "conv_id", "h", "n_turns", F.size("head").cast("long").alias("n_head"),
        *(product("head", lane, F.size("head")).alias(f"head{lane}") for lane in (0, 1)),
        *(product("own", lane, F.col("h")).alias(f"left{lane}") for lane in (0, 1)))
    long = "conv_id long, depth long, n_bytes long, t long, ends long, f0 long, p0 long, f1 long, p1 long"
    own = turns.join(plan, "conv_id").where("pos > h").mapInArrow(_combine, long)
    whole = (F.size("head") == F.col("depth")) & (F.col("n_turns") <= F.col("h"))
    root = F.struct(nothing.alias("pos"), nothing.alias("s0"), nothing.alias("s1"), nothing.alias("t0"), nothing.alias("n_bytes"))
    given = rebuilt.select("conv_id", "h", "n_turns", "head", F.posexplode(F.concat(F.array(root), "head")).alias("i", "x")).select(
        "conv_id", F.col("i").cast("long").alias("depth"), "x.n_bytes", F.col("x.t0").alias("t"), "head", "h", "n_turns",
        *(c for lane in (0, 1) for c in (F.col(f"x.s{lane}").alias(f"f{lane}"), product("head", lane, F.col("i") - 1).alias(f"p{lane}"))))
    given = given.withColumn("ends", whole.cast("long")).select(own.columns)
    return stage(own.unionByName(given), "prefix-members")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, which come in order; the ids are read as a stream."""
    node, digest, done = None, None, []
    for batch in batches:
        keys = np.stack([_column(batch, n, np.int64) for n in NODE], axis=1)
        ids = batch.column(batch.schema.get_field_index("conv_id")).cast(pa.string()).to_pylist()
        cuts = np.flatnonzero(np.append(True, (np.diff(keys, axis=0) != 0).any(axis=1))).tolist() if ids else []
        for a, b in zip(cuts, [*cuts[1:], len(ids)]):
            here = tuple(keys[a].tolist())
            if here != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(ids[a:b]).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=[*NODE, "ends_sha256"])
            done = []
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names=[*NODE, "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """A row per node: its least member ``conv_id``, ``depth``, the parent's least member, the numbers of members, children
    and childless nodes below, the bytes ``saved_tokens`` that storing shared turns once would save there, and a digest of
    the conversations that end at the node."""
    members = memberships(conversations)
    same = F.min("t") == F.max("t")
    for lane in (0, 1):
        same &= F.min(f"p{lane}") == F.max(f"p{lane}")
    nodes = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("n_bytes").alias("n_bytes"),
        F.min("p0").alias("p0"), F.min("p1").alias("p1"), same.alias("same"))
    clash = F.raise_error(F.lit("different prefixes have one fingerprint")).cast("long")
    nodes = stage(nodes.withColumn("n_convs", F.when(F.col("same"), F.col("n_convs")).otherwise(clash)).drop("same"), "prefix-nodes")
    above = [(F.col("depth") - 1).alias("depth"), F.col("p0").alias("f0"), F.col("p1").alias("f1")]
    children = nodes.where("depth > 0").select(*above).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.join(children, NODE).select(
        (F.col("depth") + 1).alias("depth"), F.col("f0").alias("p0"), F.col("f1").alias("p1"), F.col("conv_id").alias("parent_conv_id"))
    own = (F.col("n_convs") - 1) * F.col("n_bytes")
    tree = stage(nodes.join(children, NODE, "left").fillna(0, "n_children").join(parents, ["depth", "p0", "p1"], "left")
                 .select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", own.alias("own")), "prefix-tree")
    # All that is summed for a conversation counts at each of its nodes, but for what lies above a node of its own.
    sums = tree.groupBy("conv_id").agg(F.sum("own").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = members.select("conv_id", *NODE).join(sums, "conv_id").groupBy(*NODE).agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves"))
    ends = (members.where("ends = 1").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_digest, "depth long, f0 long, f1 long, ends_sha256 string"))
    passed = ordered_scan(tree, ["conv_id"], ["depth"], sums={"upto": F.col("own")})
    return passed.join(below, NODE).join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved") - F.col("upto") + F.col("own")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
