"""Documents linked by the Jaccard similarity of their word shingles, and their components.

A shingle that one document alone has cannot be shared, so inverted lists of length one are
dropped first, with every document that keeps too few shingles to reach the similarity.  What
is left is ordered by list length.  Two linked documents share one of their first shingles in
that order; all documents of such a list meet under the smallest of them, where a T-occurrence
search finds the links: it merges the short lists, and looks up in the long ones only the
candidates that can still reach the required overlap (DivideSkip).  In larger groups nearly all
are candidates of each other, so there the long lists are looked up for all pairs at once.

Documents with the same shingles are one node, named by a 64-bit digest of them.  Only components are asked for, so a search
stops at the first link into a component instead of listing all pairs of near copies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.llm.bytewords import mixed, split_words, text_blocks, word_hashes
from lexiroute.llm.tables import stored
from lexiroute.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
LISTED_PER_TASK = 1 << 20
DOCS_PER_SEARCH = 1024
QUICK_LOOKS = 4
ALL_PAIRS_FROM = 64
LISTS_PER_PRODUCT = 1024
_LOW48 = np.uint64((1 << 48) - 1)


def required(n: np.ndarray | int):
    """The least overlap with any linked document of one that has ``n`` shingles."""
    return (PERCENT * n + 99) // 100


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles: runs of five words, or the whole
    text if it has fewer; none without words."""
    words = split_words(texts)
    h = word_hashes(words)
    first = np.searchsorted(words.text, np.arange(len(texts) + 1))
    runs = np.zeros(max(len(h) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k in range(SHINGLE_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + h[k: k + len(runs)]
    runs, out = mixed(runs), []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(runs[a: b - SHINGLE_WORDS + 1]))
        else:
            whole = np.full(1, b - a, np.uint64)
            for x in h[a:b]:
                whole = mixed(whole + x)
            out.append(whole if b > a else whole[:0])
    return out


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_blocks(batches):
        sets = shingle_sets(piece.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("row"), pa.array([len(s) for s in sets], pa.int64()),
                                          pa.array(_digests(sets))], ["doc_id", "row", "n", "node"])


def _packed(hashes: np.ndarray) -> bytes:
    """48 bits of each value."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view("<u8")


_LISTS = "part int, block long, nodes binary, sizes binary, shingles binary"
_SHARED = "block long, part int, nodes binary, sizes binary, shared binary, shingles binary, lengths binary"


def _lists_by_part(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Deal the shingles of each block of texts by their highest bits; part 0 names the nodes."""
    for piece in text_blocks(batches, 1 << 22):
        sets = shingle_sets(piece.column("text").to_pylist())
        cuts = (np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.zeros(0, np.uint64)
        bounds = np.stack([np.concatenate([[0], np.searchsorted(s, cuts), [len(s)]]) for s in sets])
        sizes = np.diff(bounds, axis=1).astype("<u4")
        rows = [(p, _packed(np.concatenate([s[a:b] for s, a, b in zip(sets, bounds[:, p], bounds[:, p + 1])])))
                for p in range(1 << bits)]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([p for p, _ in rows], pa.int32()), "block": pa.array([piece.column("row")[0].as_py()] * len(rows), pa.int64()),
            "nodes": pa.array([_digests(sets).tobytes() if p == 0 else b"" for p, _ in rows], pa.binary()),
            "sizes": pa.array([sizes[:, p].tobytes() for p, _ in rows], pa.binary()), "shingles": pa.array([x for _, x in rows], pa.binary())})


def _shared_shingles(lists: pa.Table) -> pa.Table:
    """Of one part of all inverted lists, what occurs in several documents, with list lengths."""
    rows = lists.to_pylist()
    shingles = _unpacked(b"".join(r["shingles"] for r in rows))
    order = np.argsort(shingles)
    ranked = shingles[order]
    edge = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1], [True]])) if len(ranked) else np.zeros(1, int)
    length = np.empty(len(shingles), np.uint32)
    length[order] = np.repeat(np.diff(edge), np.diff(edge))
    out, at = [], 0
    for r in rows:
        sizes = np.frombuffer(r["sizes"], "<u4")
        end = at + int(sizes.sum())
        own, mine = length[at:end], shingles[at:end]
        keep = own > 1
        shared = np.bincount(np.repeat(np.arange(len(sizes)), sizes), keep, len(sizes)).astype("<u4")
        out.append({"block": r["block"], "part": r["part"], "nodes": r["nodes"], "sizes": r["sizes"], "shared": shared.tobytes(),
                    "shingles": _packed(mine[keep]), "lengths": np.minimum(own[keep], 65535).astype("<u2").tobytes()})
        at = end
    return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("part", pa.int32()), *[
        (c, pa.binary()) for c in ("nodes", "sizes", "shared", "shingles", "lengths")]]))


def _candidates(parts: pa.Table) -> pa.Table:
    """Put the documents of a block together again, shortest lists first, and keep those that
    share enough shingles to be linked with any other."""
    rows = parts.to_pylist()
    n = sum(np.frombuffer(r["sizes"], "<u4").astype(np.int64) for r in rows)
    doc = np.concatenate([np.repeat(np.arange(len(n)), np.frombuffer(r["shared"], "<u4")) for r in rows])
    shingle = np.concatenate([_unpacked(r["shingles"]) | np.uint64(r["part"] << 48) for r in rows]).view(np.int64)
    length = np.concatenate([np.frombuffer(r["lengths"], "<u2") for r in rows])
    able = np.bincount(doc, minlength=len(n)) >= np.maximum(required(n), 1)
    keep = able[doc]
    doc, shingle, length = doc[keep], shingle[keep], length[keep]
    order = np.lexsort((shingle, length, doc))
    docs = np.flatnonzero(able)
    offsets = np.append(np.searchsorted(doc[order], docs), len(order)).astype(np.int32)
    nodes = np.frombuffer(b"".join(r["nodes"] for r in rows), "<i8")
    return pa.table({"node": pa.array(nodes[docs], pa.int64()), "n": pa.array(n[docs], pa.int64()),
                     "shingles": pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingle[order]))})


def divide_skip(lists: list[np.ndarray], least: int) -> np.ndarray:
    """The values that occur in at least ``least`` of the sorted lists.

    The ``least - 1`` longest lists are only searched for values found in the others; a value
    is given up as soon as the lists left cannot bring it to ``least``."""
    lists = sorted(lists, key=len)
    short = len(lists) - least + 1
    if short <= 0:
        return np.zeros(0, np.int64)
    found, times = np.unique(np.concatenate(lists[:short]), return_counts=True)
    for left, longer in zip(range(least - 1, 0, -1), lists[short:]):
        able = times + left >= least
        found, times = found[able], times[able]
        at = np.minimum(np.searchsorted(longer, found), len(longer) - 1)
        times = times + (longer[at] == found)
    return found[times >= least]


def overlaps(postings: np.ndarray, bounds: np.ndarray, docs: int) -> np.ndarray:
    """How many lists each two of ``docs`` documents share.  List i is ``postings[bounds[i]: bounds[i + 1]]``, sorted.

    Short lists are counted pair by pair, long ones by matrix products."""
    length, both = np.diff(bounds), np.zeros(docs * docs, np.float32)
    short = max(docs // 64, 1)
    for n in range(2, short + 1):
        lists = postings[bounds[:-1][length == n][:, None] + np.arange(n)]
        a, b = np.triu_indices(n, 1)
        step = max((1 << 20) // len(a), 1)
        for i in range(0, len(lists), step):
            np.add.at(both, (lists[i: i + step, a] * docs + lists[i: i + step, b]).ravel(), np.float32(1))
    both = both.reshape(docs, docs)
    both = both + both.T
    long = np.flatnonzero(length > short)
    for i in range(0, len(long), LISTS_PER_PRODUCT):
        some = long[i: i + LISTS_PER_PRODUCT]
        has = np.zeros((docs, len(some)), np.float32)
        has[np.concatenate([postings[bounds[j]: bounds[j + 1]] for j in some]), np.repeat(np.arange(len(some)), length[some])] = 1
        both += has @ has.T
    return both


def _joined(both: np.ndarray, n: np.ndarray) -> list[tuple[int, int]]:
    """Each document but the first of its component, with that first one."""
    out, left = [], np.arange(len(n))
    while len(left):
        start, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            shared = both[np.ix_(front, left)].astype(np.int64)
            near = (100 * shared >= PERCENT * (n[front][:, None] + n[left] - shared)).any(axis=0)
            front, left = left[near], left[~near]
            out += [(d, start) for d in front]
    return out


def _links(group: pa.Table) -> pa.Table:
    """Search one group of documents; each is joined with an earlier one of its component."""
    nodes, n = group.column("node").to_numpy(), group.column("n").to_numpy()
    order = np.argsort(nodes)
    sets = [group.column("shingles")[int(i)].values.to_numpy() for i in order]
    nodes, n = nodes[order], n[order]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    values, which = np.unique(np.concatenate(sets), return_inverse=True)
    by_list = np.argsort(which, kind="stable")
    postings, bounds = owner[by_list], np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(values)))])
    if len(sets) >= ALL_PAIRS_FROM:
        pairs = nodes[np.array(_joined(overlaps(postings, bounds, len(sets)), n), int).reshape(-1, 2)]
        return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})
    lists_of = np.split(which, np.cumsum(size)[:-1])
    ranked = [np.sort(s) for s in sets]
    root = np.arange(len(sets))
    links = []

    def linked(a: int, b: int) -> bool:
        both = len(np.intersect1d(ranked[a], ranked[b], assume_unique=True))
        return 100 * both >= PERCENT * (n[a] + n[b] - both)

    def join(a: int, b: int) -> None:
        links.append((nodes[a], nodes[b]))
        root[root == root[a]] = root[b]

    for q in range(1, len(sets)):
        least = int(required(n[q]))
        lists = sorted((postings[bounds[i]: bounds[i + 1]] for i in lists_of[q]), key=len)
        near = np.unique(np.concatenate(lists[: len(lists) - least + 1])) if len(lists) >= least else np.zeros(0, int)
        near = near[near < q]
        for _ in range(QUICK_LOOKS):  # near copies are mostly linked with the first that one looks at
            near = near[root[near] != root[q]]
            if not len(near):
                break
            if linked(q, near[0]):
                join(q, near[0])
            else:
                near = near[1:]
        near = near[root[near] != root[q]]
        if len(near):
            found = divide_skip(lists, least)
            for c in found[np.isin(found, near)]:
                if root[c] != root[q] and linked(q, c):
                    join(q, c)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) reaches: ``node``, ``root``.

    Alternates between linking larger and smaller neighbours with the smallest one until
    nothing changes (large-star and small-star)."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def similar_documents(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of 0.8 or more.

    Takes ``doc_id`` and ``text`` and returns a row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links reach), ``row`` (the given number of
    the row, or else its number in the scan) and ``representative`` (true for one row of each component).  Null and empty texts have no shingles and stay alone.  Repeated
    rows are linked; a component whose ids are all null has a null id."""
    rows = docs.select("doc_id", (F.monotonically_increasing_id() if row is None else row).alias("row"), F.col("text").cast("binary").alias("text"))
    known = stored(rows.mapInArrow(_nodes, "doc_id long, row long, n long, node long"), "sets")
    total = known.agg(F.sum("n")).first()[0] or 0
    bits = min(15, int(total // LISTED_PER_TASK).bit_length())
    shared = (rows.select("row", "text").mapInArrow(lambda b: _lists_by_part(b, bits), _LISTS)
                  .groupBy("part").applyInArrow(_shared_shingles, _SHARED)
                  .groupBy("block").applyInArrow(_candidates, "node long, n long, shingles array<long>"))
    nodes = stored(shared.dropDuplicates(["node"]), "nodes")

    # The first shingles of each node, each pointing at the smallest node of its list.
    first = F.slice("shingles", F.lit(1), (F.size("shingles") - F.ceil(F.col("n") * PERCENT / 100) + 1).cast("int"))
    listed = nodes.select("node", F.explode(first).alias("shingle"))
    leaders = listed.groupBy("shingle").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    meets = stored(listed.join(leaders, "shingle").select("node", "leader").distinct(), "meetings")
    slices = meets.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / DOCS_PER_SEARCH).cast("int").alias("k"))
    own = F.pmod(F.xxhash64("node"), F.col("k")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("k") - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    groups = meets.join(slices, "leader").select("node", "leader", F.explode(pairs).alias("pair"))
    links = groups.join(nodes, "node").groupBy("leader", "pair").applyInArrow(_links, "a long, b long")

    alone = F.when(F.col("n") == 0, F.col("row"))
    rooted = known.join(components(links), "node", "left").select("doc_id", "row", "n", F.coalesce("root", "node").alias("root"), alone.alias("alone"))
    smallest = rooted.groupBy("root", F.col("alone").alias("_alone")).agg(F.min("doc_id").alias("component_id"), F.min(F.struct("doc_id", "row")).alias("first"))
    return rooted.join(smallest.withColumnRenamed("root", "_root"), (F.col("root") == F.col("_root")) & F.col("alone").eqNullSafe(F.col("_alone"))) \
        .select("doc_id", F.col("n").alias("n_shingles"), "component_id", "row", (F.col("row") == F.col("first.row")).alias("representative"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents")).drop("row", "representative")
