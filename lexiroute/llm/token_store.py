"""Encode documents into token ids and keep them in a compact columnar file format.

Ids are cut into blocks of a fixed size.  A block is transposed into planes - all first bytes,
all second bytes and so on, or all lowest bits and so on - and each plane is compressed by
itself; small ids leave the upper planes almost empty.  A store is a Parquet folder with one
row per block.  The columns beside the planes are its index: the shard and place of the block
and the documents that end in it.  Shards hold about ``SHARD_IDS`` ids, so that one task can restore them."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexiroute.llm.bytewords import gathered, split_words, text_blocks, word_hashes
from lexiroute.llm.tables import bound_batches
from lexiroute.session import scratch_path
from lexiroute.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SHARD_BYTES = 1 << 24  # of text that one task sorts
SHARD_IDS = 1 << 22
BLOCK_IDS = 1 << 16
END_ID = 1
REMEMBERED_WORDS = 1 << 19
STORE_SCHEMA = ("shard long, block int, first long, n_ids int, doc_ids array<long>, doc_ends array<long>, "
                "planes array<binary>")


class WordEncoder:
    """Encodes texts with a tokenizer that never merges across white space, each word once.

    Holds the ids of up to ``REMEMBERED_WORDS`` words and starts afresh beyond that."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)  # sorted word hashes; start and length point into ids
        self.start = self.length = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, keys: np.ndarray, spelled: list[str]) -> None:
        found = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in spelled]
        length = np.array([len(x) for x in found], np.int64)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts with an end id after each text, and how many each text has."""
        words = split_words(texts, lower=False)
        keys, first, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.sum() + len(self.keys) > REMEMBERED_WORDS:
            self._forget()
            new[:] = True
        data, at = words.joined.tobytes(), first[new]
        self._learn(keys[new], [data[a:b].decode("utf-8", "replace")
                                for a, b in zip(words.start[at].tolist(), words.end[at].tolist())])
        known = np.searchsorted(self.keys, keys)[which]
        length = self.length[known]
        ids = gathered(self.ids, self.start[known], length)
        n_ids = np.bincount(words.text, length, len(texts)).astype(np.int64)
        return np.insert(ids, np.cumsum(n_ids), END_ID), n_ids + 1


@lru_cache(1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of a block of ids: 4 of bytes or 32 of bits, lowest first."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if bits:
        each = np.unpackbits(planes, axis=0, bitorder="little")
        planes = np.packbits(each, axis=1)
    press = zstandard.ZstdCompressor(level=3)
    return [press.compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block, from its planes of bytes or bits."""
    raw = np.stack([np.frombuffer(zstandard.ZstdDecompressor().decompress(p), np.uint8) for p in planes])
    if len(planes) == 32:
        raw = np.packbits(np.unpackbits(raw, axis=1, count=n_ids), axis=0, bitorder="little")
    return np.ascontiguousarray(raw.T).reshape(-1).view("<u4")


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, bits: bool = False,
                      order: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """Encode all texts of ``docs`` (``doc_id``, ``text``), an end id after each, and write them
    to a store at ``path``; returns the store's rows.

    Documents are sorted by the columns ``order``, nulls first.  Without any, they are not moved: they stay in
    the order of each file they are read from.  A null text counts as empty and has just the end id."""
    bound_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, first = TaskContext.get().partitionId() << 32, 0, 0
        encoder = _encoder(definition.value)
        ids, doc_ids, ends = np.empty(0, np.uint32), [], np.empty(0, np.int64)

        def cut(n: int) -> pa.RecordBatch:
            done = int(np.searchsorted(ends, first + n, "right"))
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int64()), "block": pa.array([block], pa.int32()),
                "first": pa.array([first], pa.int64()), "n_ids": pa.array([n], pa.int32()),
                "doc_ids": pa.array([doc_ids[:done]], pa.list_(pa.int64())),
                "doc_ends": pa.array([ends[:done]], pa.list_(pa.int64())),
                "planes": pa.array([to_planes(ids[:n], bits)], pa.list_(pa.binary()))}), done

        for piece in text_blocks(batches):
            more, n_ids = encoder.encode(piece.column("text").to_pylist())
            ends = np.concatenate([ends, first + len(ids) + np.cumsum(n_ids)])
            ids, doc_ids = np.concatenate([ids, more]), doc_ids + piece.column("doc_id").to_pylist()
            while len(ids) >= BLOCK_IDS:
                row, done = cut(BLOCK_IDS)
                yield row
                ids, doc_ids, ends = ids[BLOCK_IDS:], doc_ids[done:], ends[done:]
                block, first = block + 1, first + BLOCK_IDS
            if first >= SHARD_IDS:
                if len(ids):
                    yield cut(len(ids))[0]
                shard, block, first = shard + 1, 0, 0
                ids, doc_ids, ends = np.empty(0, np.uint32), [], np.empty(0, np.int64)
        if len(ids):
            yield cut(len(ids))[0]

    keys = [F.col(c).alias(f"_{i}") for i, c in enumerate(order)]
    placed = docs.select("doc_id", F.col("text").cast("binary").alias("text"), *keys)
    if order:
        size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
        sort = [f"_{i}" for i in range(len(order))]
        placed = placed.repartitionByRange(size // SHARD_BYTES + 1, *sort[:-1] or sort).sortWithinPartitions(*sort)
    placed.select("doc_id", "text").mapInArrow(blocks, STORE_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.schema(STORE_SCHEMA).parquet(path)


def _documents_of_shard(blocks: pa.Table) -> pa.Table:
    """Restore the documents of one shard from its blocks."""
    rows = blocks.sort_by("block").to_pylist()
    ids = np.concatenate([from_planes(r["planes"], r["n_ids"]) for r in rows])
    ends = np.array([e for r in rows for e in r["doc_ends"]], np.int64)
    start = np.concatenate([[0], ends[:-1]])
    data = pa.Array.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(np.append(start, ends[-1:]) * 4), pa.py_buffer(ids)])
    return pa.table({"shard": pa.array([rows[0]["shard"]] * len(ends), pa.int64()),
                     "doc_id": pa.array([d for r in rows for d in r["doc_ids"]], pa.int64()),
                     "start": pa.array(start, pa.int64()), "ids": data.cast(pa.binary())})


def read_token_store(store: DataFrame) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids`` as little-endian 32-bit integers."""
    sizes = store.groupBy("shard").agg(F.max(F.col("first") + F.col("n_ids")).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    docs = store.groupBy("shard").applyInArrow(_documents_of_shard, "shard long, doc_id long, start long, ids binary")
    return docs.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def token_digests(store: DataFrame) -> DataFrame:
    """Place, length and checksum of every document in a store."""
    return read_token_store(store).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with the tokenizer in the folder ``TOKENIZER_DIR`` and read them back."""
    store = write_token_store(read_table(spark, tables_dir, "documents"), scratch_path(spark, "tokens"),
                              os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_digests(store)
