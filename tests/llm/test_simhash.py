"""Components against a comparison of all pairs of fingerprints."""

import random

from inboxeval.llm import simhash
from inboxeval.llm.components import connected_components


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(120)] for _ in range(12)]
    texts = [None, "", " ", "one", "ONE"]
    for k in range(150):
        words = list(base[k % 12])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(120)] = "changed"
        texts.append(" ".join(words))
    prints = [simhash.fingerprint_of((t or "").encode()) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:  # until nothing changes, at the latest
        least = [min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4) for a in prints]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {k: (f"{prints[k]:016x}", least[k]) for k in range(len(texts))}


def test_links_do_not_depend_on_how_cells_are_cut(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) & 0xFFFF | 0xFF0000 for _ in range(300)}  # close together, in few cells
    rows = spark.createDataFrame([(p, k) for k, p in enumerate(sorted(prints))], "print long, id long")
    parts = []
    for cut in ({}, {"tile_rows": 7, "group_tiles": 2}, {"tile_rows": 1, "group_tiles": 1}):
        found = connected_components(simhash.links(rows, 2, **cut)).collect()
        parts.append({(r.node, r.component) for r in found})
    assert parts[0] and parts[0] == parts[1] == parts[2]
