"""Text scores by a hierarchical Pitman-Yor language model over whole corpora.

A token is seated in the restaurant of its context, which is the word before it, whatever that is, after the nearest
frequent word before that.  The parent of this restaurant is that of the frequent word alone, where also the tokens sit
that follow the frequent word itself.  All these share one parent, which falls back on an even choice among all words.  A
restaurant's tables are customers of its parent.  A text's first token follows an end.  Gibbs sweeps seat the customers of
each dish anew, given the state of everything else, and the predictive probabilities of several sweeps are averaged.

Customers are dealt out to parts by the hash of their word: a part holds all customers of its words in all restaurants,
and so can sample their seating and their share of the parents by itself.  What it must know of the others is how many
tables each restaurant has.  A first pass over the corpus counts them, and each part gets those of its own contexts.
Frequent words would overload their part.  Their customers are dealt out by context instead, and what follows another
frequent word is only counted: at most ``2 / FREQUENT`` words can be frequent, so these counts fit into one small table,
which every task gets.

Defined results: A-Z is lowered; tokens are the words of a text (anything but ASCII white space), then one end.  A null
text is an empty one.  Words that were never learned share the probability of one unknown word.  Repeated rows are
learned and scored as often as they occur.  Without anything to learn from, every token is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxeval.llm.textbatch import LOWER, Rolling, row_slices, utf8, word_bounds
from inboxeval.session import stage

FREQUENT = 1 / 1000
PART_TOKENS = 2_000_000
SLICE_BYTES = 2 << 20    # larger slices name fewer words twice
SWEEPS, SAMPLES = 3, 4
STRENGTH, DISCOUNT = 1.0, 0.75
END = np.uint64(0xE4D)
_WORD, _CONTEXT = 7, 6      # bytes of a hash that tell the words and the contexts of a part apart
_WIDTHS = (_WORD, _CONTEXT, 2, 4, 4)
_SCORES = ("slice long, part int, size int, packed binary, row array<int>, doc_id array<long>, held_out array<boolean>, "
           "n_tokens array<long>, known array<int>, base array<float>, score array<float>")


@dataclass(frozen=True)
class Restaurants:
    """What all parts share.  Index 0 stands for all words that are not frequent, as contexts and as dishes."""

    frequent: np.ndarray            # sorted hashes of the frequent words
    places: np.ndarray              # their index, from 1
    parts: int = 1
    counts: np.ndarray | None = None    # tokens per preceding word and word
    customers: np.ndarray | None = None     # per restaurant of a frequent word
    tables: np.ndarray | None = None        # likewise
    words: float = 0.0              # distinct words
    shared: tuple[float, float] = (0.0, 0.0)     # customers and tables of the restaurant that all others share
    prob: np.ndarray | None = None      # per frequent word and dish; row 0 is that of the shared restaurant

    @property
    def log_prob(self) -> np.ndarray:
        return np.log10(np.maximum(self.prob, 1e-300))

    def index(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, self.places[at], 0)


def _pack(columns: list[np.ndarray], widths: tuple[int, ...]) -> bytes:
    """Whole numbers of the given widths in bytes, compressed; equal bytes of successive numbers stand together."""
    planes = [np.ascontiguousarray(c, np.uint64).view(np.uint8).reshape(-1, 8)[:, :w].T.tobytes()
              for c, w in zip(columns, widths, strict=True)]
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def _unpack(table: pa.Table, widths: tuple[int, ...]) -> list[np.ndarray]:
    """The columns of all rows (``size``, ``packed``), one after another."""
    sizes = table["size"].to_numpy()
    columns, at = [np.zeros((sizes.sum(), 8), np.uint8) for _ in widths], 0
    for size, packed in zip(sizes.tolist(), table["packed"], strict=True):
        planes = np.frombuffer(pa.decompress(packed.as_buffer(), size * sum(widths), "zstd"), np.uint8).reshape(-1, size)
        for column, w, end in zip(columns, widths, np.cumsum(widths), strict=True):
            column[at:at + size, :w] = planes[end - w:end].T
        at += size
    return [c.view(np.int64).ravel() for c in columns]


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of rows: first row, number of rows, and the row and hash of every token in order."""
    data, offsets = utf8(column)
    for a, b in row_slices(offsets, SLICE_BYTES):
        part = LOWER[data[offsets[a]:offsets[b]]]
        starts, ends, rows = word_bounds(part, offsets[a:b + 1] - offsets[a])
        last = np.cumsum(np.bincount(rows, minlength=b - a))
        yield a, b - a, np.insert(rows, last, np.arange(b - a)), np.insert(Rolling(part).hashes(starts, ends), last, END)


def _name(index: np.ndarray, hashes: np.ndarray, width: int) -> np.ndarray:
    """Frequent words by their index, others by ``width`` bytes of their hash, of which the first bit is set."""
    top = np.uint64(1 << 8 * width - 1)
    return np.where(index > 0, index.astype(np.uint64), hashes & (top - np.uint64(1)) | top)


def _contexts(model: Restaurants, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token the index of the word before it and its own, 0 if not frequent, and that of the nearest frequent word."""
    own = model.index(word)
    before = np.append(model.index(np.array([END])), own[:-1])
    return before, own, before[np.maximum.accumulate(np.where(before > 0, np.arange(len(own)), 0))]


def _dealt(model: Restaurants, word: np.ndarray, *more: np.ndarray, n: np.ndarray):
    """Customers that are not only counted: per part the columns word, context, nearest frequent word, ``more`` and the
    sums of ``n``."""
    before, own, near = _contexts(model, word)
    some = (before == 0) | (own == 0)
    context = (np.append(END, word[:-1]) + near.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)
    part = np.where(own > 0, context, word >> np.uint64(20))[some] % np.uint64(model.parts)
    part, *columns = _combine(part, _name(own, word, _WORD)[some], _name(before, context, _CONTEXT)[some], near[some],
                              *(x[some] for x in more), n=n[some])
    cuts = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1, append=-1)) if len(part) else [0]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(part[a]), [c[a:b] for c in columns]


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that are frequent in their slice (word 0: all tokens); only these can be frequent in the corpus."""
    for batch in batches:
        for _, _, _, word in _tokens(batch.column(0)):
            seen, n = np.unique(word, return_counts=True)
            often = n >= FREQUENT / 2 * len(word)
            yield pa.record_batch({"word": np.append(seen[often], np.uint64(0)).view(np.int64),
                                   "n": np.append(n[often], len(word))})


def _combine(*keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows of the keys, in order, with the sums of ``n``."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.flatnonzero(np.append(True, np.any([np.diff(k) != 0 for k in keys], axis=0))) if len(order) else order
    return *(k[new] for k in keys), np.add.reduceat(n[order], new) if len(new) else n[:0]


def _tables(rng: np.random.Generator, count: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Tables at which ``count`` customers of each dish sit; ``pull`` is the weight of opening a new one.

    Customers come one by one; where many sit already, a tenth as many come at once.
    """
    tables, seated = np.minimum(count, 1), np.minimum(count, 1)
    open_ = np.flatnonzero(count > 1)
    while len(open_):
        come = np.minimum(count[open_] - seated[open_], np.maximum(seated[open_] // 10, 1))
        chance = pull[open_] / (pull[open_] + seated[open_] - DISCOUNT * tables[open_])
        tables[open_] += rng.binomial(come, chance)
        seated[open_] += come
        open_ = open_[seated[open_] < count[open_]]
    return tables


@dataclass(frozen=True)
class Seating:
    """Customers of dishes 0, 1, ...  A cell is a dish in the restaurant of a frequent word, a pair one in a restaurant
    below it."""

    dish: np.ndarray        # per cell
    near: np.ndarray        # per cell
    direct: np.ndarray      # customers per cell that come from no restaurant below
    cell: np.ndarray        # per pair
    count: np.ndarray       # customers per pair
    pull: np.ndarray | None = None      # per pair, the weight that its restaurant gives to the parent
    known: np.ndarray | None = None     # per cell, a probability that is known already, or 0

    def sweeps(self, model: Restaurants, seed: int, alone: bool = True):
        """Gibbs sweeps: per sweep the tables of pairs, cells and dishes, the probability of each cell and dish, and the
        state of the model.

        ``alone``: these dishes are part of the model's sums.  Otherwise the sums are those of all other dishes, and each
        sweep adds its own.
        """
        rng, dishes, now = np.random.default_rng(seed), int(self.dish.max(initial=-1)) + 1, model
        below, tables = np.minimum(self.count, 1), None
        while True:
            guests = self.direct + np.bincount(self.cell, below, len(self.dish)).astype(np.int64)
            tables = np.minimum(guests, 1) if tables is None else _tables(rng, guests, _pull(now)[self.near] * shared[self.dish])
            top = np.bincount(self.dish, tables, dishes).astype(np.int64)
            above = _tables(rng, top, np.full(dishes, _spare(now)))
            if not alone:
                now = replace(model, tables=model.tables + np.bincount(self.near, tables, len(model.tables)),
                              shared=(model.shared[0] + top.sum(), model.shared[1] + above.sum()))
            shared = (top - DISCOUNT * above + _spare(now)) / (STRENGTH + now.shared[0])
            prob = (guests - DISCOUNT * tables + _pull(now)[self.near] * shared[self.dish]) / (STRENGTH + now.customers[self.near])
            if self.known is not None:
                prob = np.where(self.known > 0, self.known, prob)
            yield below, tables, above, prob, shared, now
            if len(self.count):
                below = _tables(rng, self.count, self.pull * prob[self.cell])


def _spare(model: Restaurants) -> float:
    """Weight that the shared restaurant gives to each word for being a word at all, and to the unknown one."""
    return (STRENGTH + DISCOUNT * model.shared[1]) / (model.words + 1)


def _pull(model: Restaurants) -> np.ndarray:
    """Weight that the restaurants of frequent words give to their parent."""
    return STRENGTH + DISCOUNT * model.tables


def _count(model: Restaurants):
    """Tokens per preceding word and word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.frequent) + 1
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for *_, word in _tokens(batch.column(0)):
                before, own, _ = _contexts(model, word)
                total += np.bincount(before * size + own, minlength=size * size)
        some = np.flatnonzero(total)
        yield pa.record_batch({"cell": some, "n": total[some]})

    return count


def _deal(model: Restaurants):
    """Customers as one row per slice and part; those of rows that are not learned count as none."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = ~batch.column(1).to_numpy(zero_copy_only=False)
            for a, _, row, word in _tokens(batch.column(0)):
                rows = [(part, len(c[0]), _pack(c, (_WORD, _CONTEXT, 2, 4)))
                        for part, c in _dealt(model, word, n=learned[a + row].astype(np.int64))]
                if rows:
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(
                        zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary()), strict=True)], ["part", "size", "packed"])

    return deal


@dataclass(frozen=True)
class Part:
    """The customers of one part, from the columns word, context and nearest frequent word."""

    words: np.ndarray       # per dish
    contexts: np.ndarray
    pair_context: np.ndarray
    pair_cell: np.ndarray
    of: np.ndarray          # per customer, its pair
    dish: np.ndarray        # per cell
    near: np.ndarray        # per cell

    @classmethod
    def of_columns(cls, word: np.ndarray, context: np.ndarray, near: np.ndarray) -> Part:
        words, dish = np.unique(word, return_inverse=True)
        contexts, at = np.unique(context, return_inverse=True)
        pairs, first, of = np.unique(dish * len(contexts) + at, return_index=True, return_inverse=True)
        cells, cell = np.unique(dish[first] << 16 | near[first], return_inverse=True)
        return cls(words, contexts, pairs % len(contexts), cell, of, cells >> 16, cells & 0xFFFF)

    def seating(self, model: Restaurants, count: np.ndarray, tables: np.ndarray) -> tuple[Seating, np.ndarray]:
        """Who sits where, given customers per pair and tables per context; and which pairs have restaurants below."""
        size = len(model.tables)
        below = self.contexts[self.pair_context] >= size
        words = self.words[self.dish]
        known = np.where(words < size, model.prob[self.near, np.where(words < size, words, 0)], 0)
        direct = np.bincount(self.pair_cell[~below], count[~below], len(self.dish)).astype(np.int64)
        return Seating(self.dish, self.near, direct, self.pair_cell[below], count[below],
                       STRENGTH + DISCOUNT * tables[self.pair_context[below]], known), below


def _seat(model: Restaurants):
    """Tables of one part.  Those in restaurants below frequent words are packed by the part that adds them up (``home``).
    The rest are sums by name: per frequent word the tables in its restaurant, and those in restaurants below; per frequent
    word and dish the latter again; then distinct words (-1), customers (-2) and tables (-3) of the shared restaurant."""
    def seat(table: pa.Table) -> pa.Table:
        number, size = table["part"][0].as_py(), len(model.tables)
        *columns, n = _unpack(table, (_WORD, _CONTEXT, 2, 4))
        part = Part.of_columns(*columns)
        count = np.bincount(part.of, n).astype(np.int64)
        seating, deep = part.seating(model, count, np.bincount(part.pair_context, np.minimum(count, 1)))
        sweeps = seating.sweeps(model, number)
        below, tables, above, *_ = [next(sweeps) for _ in range(SWEEPS)][-1]
        rare = part.words >= size
        cell_rare, cell_word = rare[part.dish], part.words[part.dish]
        up = np.bincount(seating.cell, below, len(part.dish))
        top = np.bincount(part.dish, tables)[rare]
        cells, at = np.unique((part.near * size + cell_word)[~cell_rare], return_inverse=True)
        names = np.concatenate([np.arange(size), np.arange(size) + size, cells + 2 * size, [-1, -2, -3]])
        values = np.concatenate([np.bincount(part.near[cell_rare], tables[cell_rare], size), np.bincount(part.near, up, size),
                                 np.bincount(at, up[~cell_rare]), [(top > 0).sum(), top.sum(), above[rare].sum()]])
        context = part.contexts[part.contexts >= size]
        seated = np.bincount(part.pair_context[deep], below, len(part.contexts))[part.contexts >= size].astype(np.int64)
        home, context, seated = _combine((context >> 8) % model.parts, context, n=seated)
        cuts = np.flatnonzero(np.diff(home, prepend=-1, append=-1)) if len(home) else [0]
        homes = [(int(home[a]), b - a, _pack([context[a:b], seated[a:b]], (_CONTEXT, 4)))
                 for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.table({
            "part": pa.array([number] * (len(homes) + len(names)), pa.int32()),
            "home": pa.array([h for h, *_ in homes] + [None] * len(names), pa.int32()),
            "size": pa.array([n for _, n, _ in homes] + [None] * len(names), pa.int32()),
            "packed": pa.array([p for *_, p in homes] + [None] * len(names), pa.binary()),
            "name": pa.array([None] * len(homes) + names.tolist(), pa.int64()),
            "value": pa.array([None] * len(homes) + values.tolist(), pa.float64())})

    return seat


def _add_up(table: pa.Table) -> pa.Table:
    """All tables of some contexts, for each part that has them."""
    context, tables = _unpack(table, (_CONTEXT, 4))
    _, at = np.unique(context, return_inverse=True)
    total, cuts = np.bincount(at, tables).astype(np.int64)[at], np.append(0, np.cumsum(table["size"].to_numpy()))
    packed = [_pack([context[a:b], total[a:b]], (_CONTEXT, 4)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({"part": table["part"], "size": table["size"], "packed": pa.array(packed, pa.binary())})


def train(docs: DataFrame, text: str = "text", held_out: Column | None = None) -> tuple[Restaurants, DataFrame]:
    """Learn from every row that is not ``held_out``: what all parts share, and the tables of each part's contexts."""
    spark, rows = docs.sparkSession, docs.select(F.col(text).alias("text"), (F.lit(False) if held_out is None else held_out)
                                                 .alias("held_out"))
    texts = rows.where("not held_out").select("text")
    seen = texts.mapInArrow(_frequent, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = seen.where("word = 0").agg(F.sum("n")).first()[0] or 0
    often = seen.where((F.col("word") != 0) & (F.col("n") >= FREQUENT / 2 * total)).toPandas()["word"]
    hashes = np.unique(np.append(often.to_numpy(dtype=np.int64).view(np.uint64), END))
    model = Restaurants(hashes, np.arange(1, len(hashes) + 1), max(1, -(-total // PART_TOKENS)))
    size = len(hashes) + 1
    cells = texts.mapInArrow(_count(model), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size * size, np.int64)
    counts[cells["cell"].to_numpy(dtype=np.int64)] = cells["n"]
    counts = counts.reshape(size, size)
    # First guesses of the sums, for the sweeps that find them.
    customers = counts.sum(axis=1)
    model = replace(model, counts=counts, customers=customers, tables=customers / 2, words=total / 10,
                    shared=(total / 2, total / 8), prob=np.tile(counts.sum(axis=0) / max(total, 1), (size, 1)))
    dealt = rows.mapInArrow(_deal(model), "part int, size int, packed binary")
    seated = stage(dealt.groupBy("part").applyInArrow(
        _seat(model), "part int, home int, size int, packed binary, name long, value double"), "restaurants-seated")
    sums = seated.where("name is not null").groupBy("name").agg(F.sum("value").alias("value")).toPandas().set_index("name")["value"]
    tables = seated.where("home is not null").select("part", "home", "size", "packed").groupBy("home").applyInArrow(
        _add_up, "part int, size int, packed binary")
    by_name = lambda a, b: sums.reindex(range(a, b), fill_value=0).to_numpy()
    direct = counts[1:, 1:] + by_name(2 * size, 2 * size + size * size).reshape(size, size)[1:, 1:].astype(np.int64)
    others = replace(model, customers=customers + by_name(size, 2 * size), tables=by_name(0, size),
                     words=float(sums.get(-1, 0) + (counts[:, 1:].sum(axis=0) > 0).sum()),
                     shared=(sums.get(-2, 0), sums.get(-3, 0)))
    near, dish = (x.ravel() for x in np.indices(direct.shape))
    none = np.zeros(0, np.int64)
    sweeps = Seating(dish, near + 1, direct.ravel(), none, none).sweeps(others, 0, alone=False)
    mean = np.zeros((size, size))
    for *_, prob, shared, model in [next(sweeps) for _ in range(SWEEPS + SAMPLES)][SWEEPS:]:
        mean[:, 1:] += np.vstack([shared, prob.reshape(direct.shape)]) / SAMPLES
    return replace(model, prob=mean), tables


def _read(shared):
    """Per slice the sums over its frequent words, and per slice and part the customers that were dealt out."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, slices = shared.value, TaskContext.get().partitionId() << 32
        known, log_prob = np.append(0, model.counts[:, 1:].sum(axis=0)), model.log_prob
        schema = pa.schema([("slice", pa.int64()), ("part", pa.int32()), ("size", pa.int32()), ("packed", pa.binary())] + [
            (name, pa.list_(kind)) for name, kind in (
                ("row", pa.int32()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                ("known", pa.int32()), ("base", pa.float32()), ("score", pa.float32()))])
        for batch in batches:
            held_out = batch.column(1).to_numpy(zero_copy_only=False)
            for a, count, row, word in _tokens(batch.column(2)):
                before, own, _ = _contexts(model, word)
                sums = [np.bincount(row, np.where(own > 0, x, 0), count) for x in (
                    known[own] > 0, np.log10(known[own] + 1), np.where(before > 0, log_prob[before, own], 0))]
                head = [batch.column(0).slice(a, count), pa.array(held_out[a:a + count]),
                        pa.array(np.bincount(row, minlength=count)), *map(pa.array, sums)]
                yield pa.record_batch([
                    pa.array([slices], pa.int64()), pa.array([slices % model.parts], pa.int32()),
                    *(pa.nulls(1, f.type) for f in list(schema)[2:5]), *(
                        pa.ListArray.from_arrays([0, count], x.cast(f.type.value_type, safe=False))
                        for x, f in zip(head, list(schema)[5:], strict=True))], schema=schema)
                place = (row << 1 | ~held_out[a + row]).astype(np.uint64)
                rows = [(slices, part, len(c[0]), _pack(c, _WIDTHS))
                        for part, c in _dealt(model, word, place, n=np.ones(len(word), np.int64))]
                if rows:
                    yield pa.record_batch([*(pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema)),
                                           *(pa.nulls(len(rows), f.type) for f in list(schema)[4:])], schema=schema)
                slices += 1

    return read


def _score(shared):
    """Sums over the customers of one part, per slice and row; the rows of frequent words pass through.

    A restaurant below a frequent word has as many customers as its word has there.  So the part of that word takes them
    into account, once for each time that the word stands in a text."""
    def score(table: pa.Table, tables: pa.Table) -> pa.Table:
        model, dealt = shared.value, table.filter(pa.compute.is_valid(table["packed"]))
        heads = table.filter(pa.compute.is_valid(table["doc_id"]))
        if not dealt.num_rows:
            return heads
        *columns, place, n = _unpack(dealt, _WIDTHS)
        part = Part.of_columns(*columns)
        del columns
        count = np.bincount(part.of, np.where(place & 1, n, 0)).astype(np.int64)
        of_context = np.zeros(len(part.contexts))
        if tables.num_rows:
            names, values = _unpack(tables, (_CONTEXT, 4))
            of_context[np.searchsorted(part.contexts, names)] = values
        seating, deep = part.seating(model, count, of_context)
        sweeps, mean = seating.sweeps(model, int(table["part"][0].as_py())), np.zeros(len(count))
        for below, _, _, prob, *_ in [next(sweeps) for _ in range(SWEEPS + SAMPLES)][SWEEPS:]:
            mean[~deep] += prob[part.pair_cell[~deep]] / SAMPLES
            mean[deep] += (seating.count - DISCOUNT * below + seating.pull * prob[seating.cell]) / SAMPLES
        rare, in_cell = part.words >= len(model.tables), np.bincount(part.pair_cell, count)
        total = np.bincount(part.dish, in_cell)
        value = np.log10(mean) - np.where(rare[part.dish], np.log10(STRENGTH + in_cell), 0)[part.pair_cell]
        dish = part.dish[part.pair_cell][part.of]
        places = np.repeat(np.arange(dealt.num_rows), dealt["size"].to_numpy()) << 32 | place >> 1
        rows, at = np.unique(places, return_inverse=True)
        cuts = pa.array(np.searchsorted(rows >> 32, np.arange(dealt.num_rows + 1)).astype(np.int32))
        sums = {"row": (rows & 0xFFFFFFFF).astype(np.int32),
                "known": np.bincount(at, n * (rare & (total > 0))[dish]).astype(np.int32),
                "base": np.bincount(at, n * np.where(rare, np.log10(total + 1), 0)[dish]).astype(np.float32),
                "score": np.bincount(at, n * value[part.of]).astype(np.float32)}
        out = [pa.ListArray.from_arrays(cuts, pa.array(sums[f.name])) if f.name in sums else
               dealt[f.name] if f.name in ("slice", "part") else pa.nulls(dealt.num_rows, f.type) for f in table.schema]
        return pa.concat_tables([heads, pa.table(out, schema=table.schema)])

    return score


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _gather(base: float):
    """All sums of the documents of one slice."""
    def gather(table: pa.Table) -> pa.Table:
        head, rest = (table.filter(f(table["doc_id"])) for f in (pa.compute.is_valid, pa.compute.is_null))
        tokens = _flat(head, "n_tokens")
        sums = {c: _flat(head, c).astype(np.float64) + np.bincount(_flat(rest, "row"), _flat(rest, c), len(tokens))
                for c in ("known", "base", "score")}
        return pa.table({"doc_id": head["doc_id"].combine_chunks().flatten(), "held_out": _flat(head, "held_out"),
                         "n_tokens": tokens, "n_known": sums["known"].astype(np.int64),
                         "base_score": sums["base"] - tokens * base, "score": sums["score"]})

    return gather


def score(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that were learned),
    ``train_tokens``, the log10 probability of the text by the model (``score``) and by smoothed word counts alone
    (``base_score``).  The model learns from all rows that are not ``held_out``; ids are whole numbers."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).alias("text"))
    model, tables = train(rows, "text", F.col("held_out"))
    shared, total = docs.sparkSession.sparkContext.broadcast(model), int(model.counts.sum())
    sums = (rows.mapInArrow(_read(shared), _SCORES).groupBy("part").cogroup(tables.groupBy("part"))
            .applyInArrow(_score(shared), _SCORES).groupBy("slice").applyInArrow(_gather(np.log10(total + model.words + 1)), (
                "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")))
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       "base_score", "score")
