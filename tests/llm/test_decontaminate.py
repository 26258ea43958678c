"""Hit words and items against a search for every window in every document."""

import random
import re

from inboxeval.llm import decontaminate


def test_hits_equal_brute_force(spark):
    rng = random.Random(7)
    word = lambda: rng.choice(("the", "of", "Sun", "ä", "x9", "moon", "tide", "salt", "iron", "leaf"))
    items = [" ".join(word() for _ in range(n)) for n in (1, 3, 10, 12, 25)] + [None, "", "..."]
    texts = [None, "", "no"] + [", ".join([word() for _ in range(rng.randrange(30))] + [rng.choice(items) or ""] + [word()])
                                for _ in range(80)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for k, t in enumerate(texts):
        words, hit, held = split(t), set(), set()
        for i, item in enumerate(items):
            own = split(item)
            for s in range(max(1, len(own) - 9) if own else 0):
                window = own[s:s + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        held.add(str(i))
        want[k] = (len(words), len(hit), sorted(held))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(str(i), t) for i, t in enumerate(items)], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(docs, bench).collect()}
    assert got == want
