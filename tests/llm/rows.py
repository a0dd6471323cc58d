"""Small document tables for the tests.  All texts are made up, the credentials too."""

from lexiroute.llm.tables import BATCH_BYTES

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, first_id=0):
    """One document per text, with ids from ``first_id`` and sources in turn."""
    sources = sources or ["a"]
    rows = [(first_id + i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


ODD_TEXTS = [None, "", " ", "\n\n", "a", "A\x00b", "é" * 3000, "ab " * 20000, "x" * 30000, "<|end|>", "a", None]


def bounded(blocks):
    """``blocks``, but failing on a batch that is much larger than ``BATCH_BYTES``."""
    def checked(batches):
        for batch in batches:
            assert batch.nbytes < 1.5 * BATCH_BYTES
            yield from blocks([batch])

    return checked
