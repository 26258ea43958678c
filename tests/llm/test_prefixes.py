"""The prefix trie against one built from whole texts, over conversations made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from inboxeval.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows):
    turns = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts, key=lambda t: t[:3])] for c, ts in turns.items()}
    members, ends = {}, {}
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 9
        whole = tuple(turns.get(c - c % 5, [])[:h] + turns[c][h:])
        for d in range(len(whole) + 1):
            members.setdefault(whole[:d], []).append(c)
        ends.setdefault(whole, []).append(c)
    nodes = {p: dict(children=0, leaves=0, saved=0) for p in members}
    for p, convs in members.items():
        if p:
            nodes[p[:-1]]["children"] += 1
    for p, convs in members.items():
        for d in range(len(p) + 1):
            nodes[p[:d]]["leaves"] += nodes[p]["children"] == 0
            nodes[p[:d]]["saved"] += (len(convs) - 1) * len(p[-1][1].encode()) if p else 0
    return sorted((members[p][0], len(p), members[p[:-1]][0] if p else -1, len(members[p]), n["children"], n["leaves"],
                   n["saved"], hashlib.sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest())
                  for p, n in nodes.items())


def found(spark, rows, partitions=4):
    trie = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(partitions))
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


def made_up_rows(seed):
    draw = random.Random(seed)
    rows = []
    for conv in range(70):
        if draw.random() < .9:
            shared = draw.random() < .5
            for turn in range(draw.choice([1, 2, 5, 9, 12])):
                text = f"t{turn}" if shared else draw.choice(["a", "b", "é", "", None])
                rows.append((conv, draw.choice([turn] * 9 + [None]), ["user", "assistant", None][turn % 3], text))
    rows += [(77, t, "user", f"{t % 7}") for t in range(900)]  # a conversation longer than a range
    return [r for i, r in enumerate(rows) if r[1] is not None or rows[i - 1][1] is not None] + [(None, 1, "user", "x")]


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_trie_of_texts(spark, seed):
    rows = made_up_rows(seed)
    # Equal places in one conversation would leave the order open.
    rows = list({(c, t): (c, t, r, x) for c, t, r, x in rows}.values())
    assert found(spark, rows) == plain_trie(rows)


def test_conversations_that_span_ranges(spark):
    rows = [(c, t, "user", f"{t % 7}") for c in (10, 11, 15) for t in range(700)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = prefixes.turn_products(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted((r.conv_id, r.pos) for r in turns) == [(c, t + 1) for c, t, *_ in rows]
        assert len({(r.pos, r.s0, r.s1) for r in turns}) == 700
        assert found(spark, rows) == plain_trie(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeated_rows_are_repeated_turns(spark):
    rows = [(0, 1, "user", "x")] * 3 + [(5, 1, "user", "x")] * 2
    assert found(spark, rows) == plain_trie(rows)


def test_no_conversations(spark):
    assert found(spark, [(None, 1, "user", "x")]) == []


def test_products_of_parts_are_those_of_the_whole():
    draw = np.random.default_rng(5)
    a, b = (draw.integers(0, prefixes._PRIME, 1000, dtype=np.uint64) for _ in range(2))
    assert prefixes._times(a, b).tolist() == [int(x) * int(y) % prefixes._PRIME for x, y in zip(a, b)]
    assert prefixes._power(12345, np.arange(50)).tolist() == [pow(12345, k, prefixes._PRIME) for k in range(50)]
