"""A hierarchical Pitman-Yor language model of words in context and their spelling.

Every word has a restaurant for the words that follow it; a text's end precedes the next
text's first word.  A word that opens a new table there is drawn from the parent, one restaurant
of all words.  A new table there is drawn from the next parent, which spells the word byte by
byte: a restaurant for every pair of preceding bytes, whose parent is the restaurant of the last
byte, whose parent is that of all bytes.  Customers are seated by Gibbs sampling; numbers of
tables are averaged over the samples.  How much a preceding word counts depends on the texts: the
restaurants of words share the strength that best predicts each token from the others.  As in word frequencies with one class for the unknown, a
word that training has not seen scores as "some new word": the chance of new tables times what
spelling leaves to unseen words.

The spelling model has at most 256 ** 3 entries, however large the corpus is.  Counts of words
and pairs grow with the corpus and stay distributed; only the most frequent ones, whose number
is bounded by ``FREQUENT``, are broadcast.  Pairs are dealt into parts of bounded size, and a row of their
tables has the pairs of a part as arrays.  A rare word's pairs meet in one part, those of two frequent words
are spread evenly.  Frequent words have short numbers as keys, so that their pairs take little room.  Pairs seen
once always have one table: they are summed up once, and only the others are read while tables are sampled."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from lexiroute.llm.bytewords import gathered, mixed, split_words, text_blocks, word_hashes
from lexiroute.llm.tables import Intermediates, bound_batches
from lexiroute.sources.tables import read_table

FREQUENT = 1 << 18
DISCOUNT, STRENGTH = 0.6, 1.0
SAMPLES, BURN_IN = 6, 4
STRENGTHS = [4.0 ** k for k in range(-1, 10)]  # to choose from for words in context
END = b"\n"  # no word has this byte
PART = 1 << 19  # tokens of training for each part of the pairs


class Spelling(NamedTuple):
    """log10 probabilities of a byte after two others: ``table[row[context], byte]``."""

    row: np.ndarray
    table: np.ndarray


def seated(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator, discount: float = DISCOUNT) -> np.ndarray:
    """Sample how many tables each dish has once all its customers sit.

    ``new_table`` is the weight of opening a table for the dish.  The first 16 customers of a
    dish are seated one by one, later ones in groups of a sixteenth of those already there."""
    tables = np.minimum(customers, 1).astype(float)
    here = tables.copy()
    active = np.flatnonzero(customers > here)
    while len(active):
        group = np.minimum(np.maximum(here[active] // 16, 1), customers[active] - here[active])
        chance = new_table[active] / (new_table[active] + here[active] - discount * tables[active])
        opened = (rng.random(len(active)) < chance).astype(float)
        several = group > 1
        opened[several] = rng.binomial(group[several].astype(np.int64), np.clip(chance[several], 0, 1))
        tables[active] += opened
        here[active] += group
        active = active[customers[active] > here[active]]
    return tables


def spelling_model(codes: np.ndarray, customers: np.ndarray, seed: int = 0) -> Spelling:
    """Fit the byte restaurants to counts of byte triples (``codes`` in base 256).

    Gibbs sweeps seat the customers of every restaurant given its parent's probabilities and
    pass one customer per table on to the parent."""
    rng = np.random.default_rng(seed)
    contexts, at = np.unique(codes >> 8, return_inverse=True)
    last, byte = contexts & 255, codes & 255
    base = np.full(256, 1 / 256)
    parent = np.tile(base, (256, 1))
    total = np.bincount(at, customers, len(contexts))
    averaged = np.zeros((len(contexts) + 256, 256))
    tables = np.minimum(customers, 1).astype(float)
    for sweep in range(BURN_IN + SAMPLES):
        opened = np.bincount(at, tables, len(contexts))
        tables = seated(customers, (STRENGTH + DISCOUNT * opened[at]) * parent[last[at], byte], rng)
        opened = np.bincount(at, tables, len(contexts))
        up = np.zeros((256, 256))
        np.add.at(up, (last[at], byte), tables)
        weight = (STRENGTH + DISCOUNT * np.minimum(up, 1).sum(1, keepdims=True)) * base
        up_tables = seated(up.ravel(), weight.ravel(), rng).reshape(256, 256)
        top = up_tables.sum(0)
        top_tables = np.minimum(top, 1)
        base = (top - DISCOUNT * top_tables + (STRENGTH + DISCOUNT * top_tables.sum()) / 256) / (STRENGTH + top.sum())
        parent = (up - DISCOUNT * up_tables + (STRENGTH + DISCOUNT * up_tables.sum(1, keepdims=True)) * base) \
            / (STRENGTH + up.sum(1, keepdims=True))
        if sweep >= BURN_IN:
            own = ((STRENGTH + DISCOUNT * opened) / (STRENGTH + total))[:, None] * parent[last]
            own[at, byte] += (customers - DISCOUNT * tables) / (STRENGTH + total[at])
            averaged += np.concatenate([own, parent])
    row = len(contexts) + (np.arange(1 << 16) & 255)
    row[contexts] = np.arange(len(contexts))
    return Spelling(row.astype(np.int32), np.log10(averaged / SAMPLES).astype(np.float32))


def _spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte triples of words with two line ends before and a space after each; their bounds."""
    length = end - start + 3
    bounds = np.concatenate([[0], np.cumsum(length)])
    text = np.full(bounds[-1], 10, np.int64)
    inner = np.ones(bounds[-1], bool)
    inner[bounds[:-1]] = inner[bounds[:-1] + 1] = inner[bounds[1:] - 1] = False
    text[inner] = gathered(data, start, end - start)
    text[bounds[1:] - 1] = 32
    codes = (text[:-2] << 16) + (text[1:-1] << 8) + text[2:]
    return codes, bounds


def spelling_log10(model: Spelling, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """log10 of the probability that the bytes restaurants spell each word and then stop."""
    if not len(start):
        return np.zeros(0)
    codes, bounds = _spelled(data, start, end)
    each = np.append(model.table[model.row[codes >> 8], codes & 255], [0, 0])
    each[bounds[1:] - 1] = each[bounds[1:] - 2] = 0  # triples that reach into the next word
    return np.add.reduceat(each, bounds[:-1], dtype=np.float64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_blocks(batches):
        texts = piece.column("text").to_pylist()
        words = split_words(texts)
        _, first, n = np.unique(word_hashes(words), return_index=True, return_counts=True)
        length = words.end[first] - words.start[first]
        offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
        spelled = pa.Array.from_buffers(pa.binary(), len(first), [
            None, pa.py_buffer(offsets), pa.py_buffer(gathered(words.joined, words.start[first], length))])
        yield pa.RecordBatch.from_arrays([spelled, pa.array(n, pa.int64())], ["word", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([END], pa.binary()), pa.array([len(texts)], pa.int64())], ["word", "n"])


def _words_of(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, bounds and hashes of a binary column ``text`` that holds one word a row; the
    end mark becomes a word without bytes."""
    words = split_words(piece.column("text").to_pylist(), lower=False)
    size = np.diff(words.text_end, prepend=-1) - 1
    start = words.text_end - size
    end = words.text_end.copy()
    mark = np.ones(len(end), bool)
    mark[words.text] = False
    end[mark] = start[mark]
    hashes = np.zeros(len(end), np.uint64)
    hashes[words.text] = word_hashes(words)
    return words.joined, start, end, hashes


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_blocks(batches):
        data, start, end, _ = _words_of(piece)
        codes, bounds = _spelled(data, start, end)
        keep = np.ones(bounds[-1], bool)
        keep[bounds[1:] - 1] = keep[bounds[1:] - 2] = False
        code, n = np.unique(codes[keep[:-2]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(code, pa.int64()), pa.array(n, pa.int64())], ["code", "n"])


def word_keys(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The place of each frequent word among all of them, from 1, and the hash of any other."""
    if not len(frequent):
        return hashes
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, at + 1, hashes)


def _neighbours(texts: list[bytes | None], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of each token's preceding token and of itself, and its text.  The hash of ends is 0."""
    words = split_words(texts)
    is_end = np.ones(len(words.text) + len(texts), bool)
    is_end[np.arange(len(words.text)) + words.text] = False
    token = np.zeros(len(is_end), np.int64)
    token[~is_end] = word_hashes(words).view(np.int64)
    token = word_keys(token, frequent)
    return np.concatenate([word_keys(np.zeros(1, np.int64), frequent), token[:-1]]), token, np.cumsum(is_end) - is_end


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit key of two words' keys, short if both are."""
    word = word.view(np.uint64)
    return context ^ (word << np.uint64(20) | word >> np.uint64(44)).view(np.int64)


def _is_frequent(keys: np.ndarray) -> np.ndarray:
    return (keys >= 1) & (keys <= FREQUENT)


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(keys.view(np.uint64)) % np.uint64(parts)).astype(np.min_scalar_type(parts))


def _part_of_pairs(context: np.ndarray, word: np.ndarray, parts: int) -> np.ndarray:
    """The part of a pair is that of its rare word, if it has one."""
    both = np.where(_is_frequent(context), pair_keys(context, word), context)
    return _part_of(np.where(_is_frequent(word), both, word), parts)


def packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on, which compress well for small numbers."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(column: pa.Array | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """The values of all rows of a column of ``packed`` arrays."""
    size = np.dtype(dtype).itemsize
    rows = [np.frombuffer(x, np.uint8).reshape(size, -1).T for x in column.to_pylist()]
    return np.concatenate([np.zeros((0, size), np.uint8), *rows]).view(dtype).ravel()


def _dealt(part: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """A row for each part that occurs, with its values of every column in their order."""
    order = np.argsort(part, kind="stable")
    own, start = np.unique(part[order], return_index=True)
    return {"part": pa.array(own.astype(np.int32))} | {
        name: pa.array([packed(x) for x in np.split(values[order], start[1:])] if len(own) else [], pa.binary())
        for name, values in columns.items()}


def _most_of_rare(rows: DataFrame) -> int:
    """The least count ``c`` that at most ``FREQUENT`` of the things counted exceed, of which each row stands
    for ``n``; from sizes of groups of similar counts."""
    groups = rows.groupBy(F.floor(F.log2("c") * 8)).agg(F.max("c"), F.sum("n")).collect()
    more = 0
    for _, most, n in sorted(groups, reverse=True):
        more += n
        if more > FREQUENT:
            return most
    return 0


class LanguageModel(NamedTuple):
    """``vocabulary`` has the ``key`` and count ``c`` of each word, log10 of its probability
    among all words (``log10_word``) and of what its own restaurant leaves to that parent
    (``log10_left``).  ``pair_parts`` has rows of arrays with the ``key`` and count ``c`` of each pair of neighbours,
    and log10 of how much likelier the second is than by the parent alone (``value``), dealt into ``parts``.
    ``frequent`` has the sorted hashes of the words with short keys."""

    vocabulary: DataFrame
    pair_parts: DataFrame
    parts: int
    n_tokens: int
    n_words: int
    log10_new: float  # of the probability of some new word
    frequent: np.ndarray

    def pairs_over(self, count: int) -> DataFrame:
        """A row with ``key``, ``c`` and ``gain`` for each pair seen more than ``count`` times."""
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1)
                    c = unpacked(row.column("c"))
                    yield pa.RecordBatch.from_pydict({"key": unpacked(row.column("key"))[c > count], "c": c[c > count],
                                                      "gain": unpacked(row.column("value"), np.float32)[c > count]})

        return self.pair_parts.mapInArrow(rows, "key long, c long, gain float")

    @property
    def pairs(self) -> DataFrame:
        return self.pairs_over(0)


def _discount(once: int, twice: int) -> float:
    """The discount of a restaurant, from how many dishes have one customer and two."""
    return min(max(once / max(once + 2 * twice, 1), 0.01), 0.95)


def _with_tables(rows: DataFrame, discount: float) -> DataFrame:
    """Seat the ``customers`` of each row given the weight of a ``new_table``; adds ``tables``."""
    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                customers, weight = (batch.column(c).to_numpy().astype(float) for c in ("customers", "new_table"))
                rng = np.random.default_rng(int(np.bitwise_xor.reduce(batch.column("key").to_numpy().view(np.uint64))))
                mean = sum(seated(customers, weight, rng, discount) for _ in range(SAMPLES)) / SAMPLES
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(mean)], [*batch.schema.names, "tables"])

    return rows.mapInArrow(seat, StructType([*rows.schema.fields, StructField("tables", DoubleType())]))


PAIRS = "part int, context binary, word binary, customers binary"


def _added(group: pa.Table) -> pa.Table:
    """Add up the customers of equal pairs in a part.  Pairs seen once and others get a row each."""
    context, word, n = (unpacked(group.column(c)) for c in ("context", "word", "customers"))
    _, first, at = np.unique(pair_keys(context, word).view(np.uint64), return_index=True, return_inverse=True)
    customers = np.bincount(at, n).astype(np.int64)
    rows = [(first[keep], customers[keep]) for keep in (customers == 1, customers > 1)]
    return pa.table({"part": pa.array([group.column("part")[0].as_py()] * 2, pa.int32()),
                     "context": [packed(context[k]) for k, _ in rows], "word": [packed(word[k]) for k, _ in rows],
                     "customers": [packed(n) for _, n in rows], "repeated": [False, True],
                     "once": [len(rows[0][0]), 0], "twice": [0, int((customers == 2).sum())]})


def _tables(row: pa.RecordBatch) -> np.ndarray:
    """The tables of each pair in a row.  Pairs without them have one each."""
    if row.column("tables").null_count:
        return np.ones(len(unpacked(row.column("customers"))))
    return unpacked(row.column("tables"), np.float64)


def _tables_by_word(pairs: DataFrame) -> DataFrame:
    """The number of tables that each word (``key``) has in all contexts (``sent``) and in its own restaurant (``own``).

    A task adds up those of frequent words over all of its rows."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, FREQUENT + 1))
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                sides = [unpacked(row.column(c)) for c in ("word", "context")]
                tables = _tables(row)
                for side, keys in enumerate(sides):
                    often = _is_frequent(keys)
                    total[side] += np.bincount(keys[often], tables[often], FREQUENT + 1)
                    rare, at = np.unique(keys[~often], return_inverse=True)
                    n, none = np.bincount(at, tables[~often], len(rare)).astype(float), np.zeros(len(rare))
                    yield pa.RecordBatch.from_pydict({"key": rare, "sent": none if side else n, "own": n if side else none})
        used = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_pydict({"key": used, "sent": total[0, used], "own": total[1, used]})

    return pairs.mapInArrow(sums, "key long, sent double, own double").groupBy("key").agg(F.sum("sent").alias("sent"), F.sum("own").alias("own"))


def _all_words(known: DataFrame, pairs: DataFrame, held: Intermediates) -> tuple[DataFrame, float]:
    """Seat one customer in the restaurant of all words for each table of words in context: those of ``pairs``, and
    one for each pair seen once, of which ``known`` has the numbers by word (``sent``) and by context (``once``).

    Returns each word's ``key``, ``c``, ``once``, probability ``p`` and the number of tables ``opened`` in
    its own restaurant; and log10 of the probability of a new word."""
    both = known.join(_tables_by_word(pairs).select("key", F.col("sent").alias("_to"), F.col("own").alias("_at")), "key", "left")
    waiting = held.stored(both.select("key", "c", "spelled", "once", F.round(F.col("sent") + F.coalesce("_to", F.lit(0.0))).alias("customers"),
                                      (F.col("once") + F.coalesce("_at", F.lit(0.0))).alias("opened")), "customers")
    customers, tables, *few = waiting.agg(F.coalesce(F.sum("customers"), F.lit(0.0)), F.count(F.lit(1)),
                                          F.count_if(F.col("customers") == 1), F.count_if(F.col("customers") == 2)).first()
    own = _discount(*few)
    for again in (True, False):  # only the last seats are written
        seats = _with_tables(waiting.withColumn("new_table", (STRENGTH + own * tables) * F.col("spelled")), own)
        seats = seats if again else held.stored(seats, "seats")
        tables, spelled = seats.agg(F.coalesce(F.sum("tables"), F.lit(0.0)), F.coalesce(F.sum("spelled"), F.lit(0.0))).first()
    held.drop(known.sparkSession, "customers")
    new, total = STRENGTH + own * tables, STRENGTH + customers
    p = (F.col("customers") - own * F.col("tables") + new * F.col("spelled")) / total
    return seats.select("key", "c", "once", p.alias("p"), "opened"), float(np.log10(new * max(1 - spelled, 1e-9) / total))


def _beside(pairs: DataFrame, words: DataFrame, then: Callable[[pa.Table], pa.Table] | None = None, result: str = "") -> DataFrame:
    """Add ``opened`` and ``c`` of each pair's context and ``p`` of its word, as arrays; or return the ``result`` (a
    schema) that ``then`` makes of a part with them.

    Frequent words are broadcast.  Rare ones are sent to the parts that have pairs with them."""
    names = ["p", "opened", "c"]
    words = words.select("key", *[F.col(x).cast("double").alias(x) for x in names])
    short = F.col("key").between(1, FREQUENT)
    often = words.where(short).toArrow()
    values = np.zeros((len(names), FREQUENT + 1))
    values[:, often.column("key").to_numpy()] = [often.column(x).to_numpy() for x in names]
    shared = pairs.sparkSession.sparkContext.broadcast(values)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                keys = np.concatenate([unpacked(row.column(x)) for x in ("context", "word")])
                keys = np.unique(keys[~_is_frequent(keys)])
                yield pa.RecordBatch.from_pydict({"part": np.full(len(keys), row.column("part")[0].as_py(), np.int32), "key": keys})

    def add(group: pa.Table, found: pa.Table) -> pa.Table:
        keys, first = np.unique(found.column("key").to_numpy(), return_index=True)
        own = [found.column(x).to_numpy()[first] for x in names]

        def of(side: str, name: int) -> pa.Array:
            rows = []
            for k in range(group.num_rows):
                key = unpacked(group.column(side).slice(k, 1))
                often = _is_frequent(key)
                value = shared.value[name][np.where(often, key, 0)]
                value[~often] = own[name][np.searchsorted(keys, key[~often])]
                rows.append(packed(value))
            return pa.array(rows, pa.binary())

        group = group.append_column("opened", of("context", 1)).append_column("c", of("context", 2)).append_column("p", of("word", 0))
        return then(group) if then else group

    asked = pairs.mapInArrow(rare, "part int, key long").join(words.where(~short), "key").select("part", "key", *names)
    schema = StructType([*pairs.schema.fields, *[StructField(x, BinaryType()) for x in ("opened", "c", "p")]])
    return pairs.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(add, result or schema)


def _numbers(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[tuple[pa.RecordBatch | pa.Table, list[np.ndarray]]]:
    """Each row that ``_beside`` returns, with its ``customers``, ``tables``, ``opened``, ``c`` and ``p``."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            yield row, [unpacked(row.column("customers")), _tables(row), *[unpacked(row.column(x), np.float64) for x in ("opened", "c", "p")]]


def _strength(pairs: DataFrame, words: DataFrame, discount: float) -> float:
    """The strength under which each token is likeliest, given all others of its context.

    For pairs seen once it only depends on the context, whose row in ``words`` has their number."""
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (customers, tables, opened, c, p) in _numbers(batches):
            others = customers - 1 - discount * np.minimum(tables, customers - 1)
            fit = [float(customers @ np.log((others + (x + discount * opened) * p) / (x + c - 1))) for x in STRENGTHS]
            yield pa.RecordBatch.from_pydict({"k": pa.array(range(len(fit)), pa.int32()), "fit": fit})

    opened, c = F.col("opened"), F.col("c")

    def alone(strength: float) -> Column:
        return F.sum(F.when(F.col("once") > 0, F.col("once") * F.log((strength + discount * (opened - 1)) / (strength + c - 1))))

    fit = np.array(words.agg(*[F.coalesce(alone(x), F.lit(0.0)).alias(str(k)) for k, x in enumerate(STRENGTHS)]).first())
    for k, more in pairs.mapInArrow(repeated, "k int, fit double").groupBy("k").agg(F.sum("fit")).collect():
        fit[k] += more
    return STRENGTHS[int(np.argmax(fit))]


def train(docs: DataFrame) -> LanguageModel:
    """Fit the model to the texts of ``docs``.  Without documents every word is unknown.

    Tables that only the fit reads are deleted as soon as it no longer does."""
    bound_batches(docs.sparkSession)
    held = Intermediates()
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    counted = held.stored(texts.mapInArrow(_word_counts, "word binary, n long")
                          .groupBy(F.col("word").alias("text")).agg(F.sum("n").alias("c")), "word-counts")
    triples = counted.select("text").mapInArrow(_triples, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    triples = triples.sort_values("code")
    spelling = docs.sparkSession.sparkContext.broadcast(
        spelling_model(triples["code"].to_numpy(np.int64), triples["n"].to_numpy(np.float64)))
    often = F.col("c") > _most_of_rare(counted.withColumn("n", F.lit(1)))

    def hashes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_words_of(piece)[3].view(np.int64))], ["key"])

    frequent = np.sort(counted.where(often).select("text").mapInArrow(hashes_of, "key long").toArrow().to_pandas()["key"].to_numpy(np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_blocks(batches):
            data, start, end, hashes = _words_of(piece)
            yield pa.RecordBatch.from_arrays([pa.array(word_keys(hashes.view(np.int64), shared.value)), piece.column("c"), pa.array(
                10 ** spelling_log10(spelling.value, data, start, end))], ["key", "c", "spelled"])

    known = held.stored(counted.mapInArrow(spell, "key long, c long, spelled double"), "spelled")
    n_tokens, n_words = known.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()

    parts = 1 + n_tokens // PART

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_blocks(batches):
            context, word, _ = _neighbours(piece.column("text").to_pylist(), shared.value)
            _, first, n = np.unique(pair_keys(context, word).view(np.uint64), return_index=True, return_counts=True)
            context, word = context[first], word[first]
            yield pa.RecordBatch.from_pydict(_dealt(_part_of_pairs(context, word, parts), context=context, word=word, customers=n))

    pairs = held.stored(texts.mapInArrow(count_pairs, PAIRS).groupBy("part")
                        .applyInArrow(_added, f"{PAIRS}, repeated boolean, once long, twice long"), "pair-counts")
    discount = _discount(*pairs.agg(F.coalesce(F.sum("once"), F.lit(0)), F.coalesce(F.sum("twice"), F.lit(0))).first())
    columns = ["part", "context", "word", "customers"]
    single, seats = (pairs.where(w).select(*columns, F.lit(None).cast("binary").alias("tables")) for w in (~F.col("repeated"), F.col("repeated")))
    once = _tables_by_word(single).withColumnRenamed("own", "once")
    known = held.stored(known.join(once, "key", "left").fillna(0, ["sent", "once"]), "words")
    held.drop(docs.sparkSession, "word-counts", "spelled")

    words, log10_new = _all_words(known, seats, held)
    strength, tried = STRENGTH, set()
    while strength not in tried:  # ends, as there are few to choose from
        beside = held.stored(_beside(seats, words), "beside")
        tried.add(strength)
        strength = _strength(beside, words, discount)

        def seat(batches: Iterator[pa.RecordBatch], strength: float = strength) -> Iterator[pa.RecordBatch]:
            for row, (customers, _, opened, _, p) in _numbers(batches):
                rng = np.random.default_rng(row.column("part")[0].as_py())
                weight = (strength + discount * opened) * p
                mean = sum(seated(customers, weight, rng, discount) for _ in range(SAMPLES)) / SAMPLES
                yield pa.RecordBatch.from_arrays([*row.select(columns).columns, pa.array([packed(mean)], pa.binary())], [*columns, "tables"])

        seats = held.stored(beside.mapInArrow(seat, f"{PAIRS}, tables binary"), "pair-seats")
        held.drop(docs.sparkSession, "beside")
        words, log10_new = _all_words(known, seats, held)

    def gains(group: pa.Table) -> pa.Table:
        keys, values = [], []
        for row, (customers, tables, opened, _, p) in _numbers([group]):
            keys.append(packed(pair_keys(*(unpacked(row.column(x)) for x in ("context", "word")))))
            values.append(packed(np.log10(1 + (customers - discount * tables) / ((strength + discount * opened) * p)).astype(np.float32)))
        return pa.table({"part": group.column("part"), "key": pa.array(keys, pa.binary()), "c": group.column("customers"), "value": pa.array(values, pa.binary())})

    found = held.stored(_beside(single.unionByName(seats), words, gains, "part int, key binary, c binary, value binary"), "pairs")
    room = strength + discount * F.col("opened")
    vocabulary = words.select("key", "c", F.log10("p").alias("log10_word"), F.log10(room / (strength + F.col("c"))).alias("log10_left"))
    held.drop(docs.sparkSession, "words", "pair-counts", "pair-seats")
    return LanguageModel(vocabulary, found, parts, int(n_tokens), int(n_words), log10_new, frequent)


def scored(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add to each row's ``doc_id``: ``n_tokens``, ``n_known``, ``base_score`` (log10 of the text
    under add-one word frequencies) and ``score`` (log10 under the model).

    Each token of a text precedes one other, the end the first.  So a text's score is the sum of
    ``log10_word`` and ``log10_left`` over its tokens and of ``gain`` over its pairs.
    A null or empty text has one token, the end.  Repeated rows are scored each.

    Frequent words and pairs are looked up where the texts are.  Others are sent, block by block of texts, to
    the part of the model that has them, which returns sums for each text."""
    size, parts, log10_new = float(model.n_tokens + model.n_words + 1), model.parts, model.log10_new
    question = ["kind", "part", "key", "block", "text", "n", "base", "score", "doc_id", "size"]
    words = model.vocabulary.select("key", "c", (F.col("log10_word") + F.col("log10_left")).alias("value"))

    def numbers_of_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c, n = np.unique(unpacked(batch.column("c")), return_counts=True)
            yield pa.RecordBatch.from_pydict({"c": c, "n": n})

    over = _most_of_rare(model.pair_parts.select("c").mapInArrow(numbers_of_counts, "c long, n long"))
    local = [words.where(F.col("c") > _most_of_rare(words.withColumn("n", F.lit(1)))), model.pairs_over(over).withColumnRenamed("gain", "value")]
    frequent = docs.sparkSession.sparkContext.broadcast(model.frequent)
    shared = docs.sparkSession.sparkContext.broadcast([
        (k, x["key"].to_numpy(np.int64), np.log10((x["c"].to_numpy(np.float64) + 1) / size), x["value"].to_numpy(np.float64))
        for k, rows in enumerate(local, 1) for x in [rows.toArrow().to_pandas().sort_values("key")]])

    def word_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, c, value = (batch.column(x).to_numpy() for x in ("key", "c", "value"))
            yield pa.RecordBatch.from_pydict(_dealt(_part_of(key, parts), key=key, c=c, value=value.astype(np.float64)))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block of texts a row (kind 0) with the sums over what is frequent, and one for each part of the
        model with the other words (kind 1) or pairs (kind 2)."""
        for piece in text_blocks(batches):
            block, rows = piece.column("row")[0].as_py(), piece.num_rows
            context, word, text = _neighbours(piece.column("text").to_pylist(), frequent.value)
            known, base, score = np.zeros(rows, np.int64), np.zeros(rows), np.zeros(rows)
            for kind, keys, log10_base, value in shared.value:
                own, first, which = np.unique((word if kind == 1 else pair_keys(context, word)).view(np.uint64), return_index=True, return_inverse=True)
                own = own.view(np.int64)
                at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
                here = (keys[at] == own if len(keys) else np.zeros(len(own), bool))[which]
                if here.any():
                    found, of = at[which[here]], text[here]
                    score += np.bincount(of, value[found], rows)
                    if kind == 1:
                        known += np.bincount(of, minlength=rows)
                        base += np.bincount(of, log10_base[found], rows)
                rest, times = np.unique(which[~here] * rows + text[~here], return_counts=True)
                part = _part_of(own, parts) if kind == 1 else _part_of_pairs(context[first], word[first], parts)
                dealt = _dealt(part[rest // rows], text=rest % rows, key=own[rest // rows], n=times)
                n = len(dealt["part"])
                none = pa.nulls(n, pa.binary())
                yield pa.RecordBatch.from_pydict({"kind": np.full(n, kind, np.int32), "block": np.full(n, block), **dealt, "base": none, "score": none,
                                                  "doc_id": pa.nulls(n, pa.list_(pa.int64())), "size": none}).select(question)
            ids = pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), piece.column("doc_id").cast(pa.int64()))
            yield pa.RecordBatch.from_pydict({
                "kind": pa.array([0], pa.int32()), "block": [block], "part": pa.array([block % parts], pa.int32()), "text": [packed(np.arange(rows))],
                "key": pa.nulls(1, pa.binary()), "n": [packed(known)], "base": [packed(base)], "score": [packed(score)],
                "doc_id": ids, "size": [packed(np.bincount(text, minlength=rows))]}).select(question)

    def answered(group: pa.Table, values: pa.Table) -> pa.Table:
        kind = group.column("kind")[0].as_py() if group.num_rows else 0
        if kind == 0:
            return group.select(question[3:])
        key, c = unpacked(values.column("key")), unpacked(values.column("c"))
        value = unpacked(values.column("value"), np.float64 if kind == 1 else np.float32).astype(np.float64)
        order = np.argsort(key)
        key, c, value = key[order], np.append(c[order], 0), np.append(value[order], log10_new if kind == 1 else 0.0)
        wanted, n = unpacked(group.column("key")), unpacked(group.column("n"))
        at = np.searchsorted(key, wanted)
        at[np.append(key, 0)[at] != wanted] = len(key)  # the place of what training has not seen
        length = np.array([len(x) // 8 for x in group.column("n").to_pylist()])
        row = np.repeat(np.arange(len(length)), length)
        text = unpacked(group.column("text"))
        most = int(text.max()) + 1
        own, which = np.unique(row * most + text, return_inverse=True)
        cuts = np.searchsorted(own, np.arange(1, len(length)) * most)
        sums = {"text": own % most, "score": np.bincount(which, n * value[at]).astype(np.float32).astype(float)}  # as exact as gains; compresses better
        if kind == 1:
            sums |= {"n": np.bincount(which, n * (c[at] > 0)).astype(np.int64), "base": np.bincount(which, n * np.log10((c[at] + 1) / size))}
        none = pa.nulls(len(length), pa.binary())
        answer = {x: pa.array([packed(y) for y in np.split(sums[x], cuts)], pa.binary()) if x in sums else none for x in ("text", "n", "base", "score")}
        return pa.table({"block": group.column("block"), **answer, "doc_id": group.column("doc_id"), "size": none})

    def totals(group: pa.Table) -> pa.Table:
        """Add up the sums for each text of a block."""
        head = group.filter(pc.is_valid(group.column("size")))
        tokens = unpacked(head.column("size"))

        def total(name: str, dtype: type) -> np.ndarray:
            some = group.filter(pc.is_valid(group.column(name)))
            return np.bincount(unpacked(some.column("text")), unpacked(some.column(name), dtype), len(tokens))

        return pa.table({"doc_id": pc.list_flatten(head.column("doc_id")), "n_tokens": tokens, "n_known": total("n", np.int64).astype(np.int64),
                         "base_score": total("base", np.float64), "score": total("score", np.float64)})

    answer = "block long, text binary, n binary, base binary, score binary, doc_id array<long>, size binary"
    values = words.mapInArrow(word_parts, "part int, key binary, c binary, value binary").withColumn("kind", F.lit(1)) \
        .unionByName(model.pair_parts.withColumn("kind", F.lit(2)))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary").alias("text"))
    questions = rows.mapInArrow(asked, f"kind int, part int, key binary, {answer}")
    return questions.groupBy("kind", "part").cogroup(values.groupBy("kind", "part")).applyInArrow(answered, answer) \
        .groupBy("block").applyInArrow(totals, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has seen six sevenths of them.

    Shuffle files are deleted as soon as a table is written."""
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7)) == 2
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out))
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                      F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
