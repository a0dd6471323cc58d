import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexiroute.llm import token_store
from lexiroute.llm.token_store import BLOCK_IDS, END_ID, from_planes, read_token_store, to_planes, token_digests, write_token_store
from tests.llm.rows import DOC_SCHEMA, ODD_TEXTS, bounded, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    for ids in (np.arange(13), np.random.default_rng(0).integers(0, 2**32, 1001), np.array([7])):
        assert from_planes(to_planes(ids.astype(np.uint32), bits), len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("bits", [False, True])
def test_store_holds_what_the_tokenizer_gives(spark, tmp_path, bits):
    words = "It's the MIT licence, version 2.0! <|endoftext|> É é é   　 naïve don't 😀"  # ́ combines
    texts = ODD_TEXTS + [words, words * 50, "several different words in a text " * 12000]
    docs = documents(spark, texts).orderBy("n_chars")
    store = write_token_store(docs.withColumn("shard", docs.doc_id), str(tmp_path / "s"), TOKENIZER, bits)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    got = {r.doc_id: r for r in read_token_store(store).collect()}
    digests = {r.doc_id: r for r in token_digests(store).collect()}
    assert len(got) == len(texts) and store.agg({"n_ids": "max"}).first()[0] == BLOCK_IDS
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        assert digests[i].n_tokens == len(ids) and digests[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table_null_and_repeated_ids(spark, tmp_path):
    docs = spark.createDataFrame([(5, "b", "en", "a", 1), (5, "a", "en", "a", 1), (None, "c", None, None, 1)], DOC_SCHEMA)
    rows = read_token_store(write_token_store(docs, str(tmp_path / "s"), TOKENIZER)).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(None, 0), (5, 2), (5, 4)] and rows[1].ids < rows[2].ids
    assert read_token_store(write_token_store(docs.limit(0), str(tmp_path / "e"), TOKENIZER)).count() == 0


def test_long_texts_are_encoded_in_bounded_batches(spark, tmp_path, monkeypatch):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(token_store, "text_blocks", bounded(token_store.text_blocks))
    store = write_token_store(documents(spark, ["word " * 100_000] * 24).coalesce(1), str(tmp_path / "s"), TOKENIZER, order=())
    assert token_digests(store).where("n_tokens > 100000").count() == 24


def test_encoder_starts_afresh_when_full(monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED_WORDS", 4)
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = token_store.WordEncoder(f.read())
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for text in ("one two three", "four one five", "six six seven two"):
        assert encoder.encode([text.encode()])[0].tolist() == [*tokenizer.encode(text).ids, END_ID]
