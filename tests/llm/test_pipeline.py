from pyspark.sql import functions as F

import corpus_pipeline
from lexiroute.llm.tables import stored
from lexiroute.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents


def test_stages_keep_columns_and_take_effect(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    seen = [set(texts)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_small), "test")
        rows = docs.collect()
        assert docs.columns == columns and all(texts[r.doc_id] == r.text for r in rows), name
        seen.append({r.doc_id for r in rows})
    good, single, clean, mixed = seen[1:]
    labels = {r.doc_id: r.quality for r in read_table(spark, sf_small, "labels").collect()}
    assert sum(labels.get(d) == 1 for d in good) > 0.97 * sum(q == 1 for q in labels.values())
    assert sum(labels.get(d) == 0 for d in good) < 0.2 * sum(q == 0 for q in labels.values())
    assert len({texts[d].lower() for d in single}) == len(single) and single < good
    items = [r.text for r in read_table(spark, sf_small, "benchmark").collect()]
    assert clean == {d for d in single if not any(i in texts[d] for i in items)} and mixed == clean
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert last.count() == len(rows)


def test_rows_are_dropped_however_later_scans_are_split(spark, sf_small):
    texts = [" ".join(f"w{k}x{i}" for i in range(30)) for k in range(8)]
    docs = stored(documents(spark, texts * 2).repartition(4), "copies")
    single = corpus_pipeline.keep_one_of_similar(spark, docs, sf_small)
    one_split = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    try:
        for name, value in one_split.items():
            spark.conf.set(name, value)
        assert sorted(r.doc_id for r in single.collect()) == list(range(8))
    finally:
        for name in one_split:
            spark.conf.unset(name)


def test_columns_of_any_name_pass_through(spark, sf_small):
    names = ["_row", "mix_tokens", "mix_place", "quality_score", "document", "row"]
    docs = read_table(spark, sf_small, "documents").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    docs, columns = stored(docs, "named"), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_small), "test")
        assert docs.columns == columns
    assert docs.count() and all(r[n] == f"{n}{r.doc_id}" for r in docs.collect() for n in names)


def test_store_keeps_the_order_of_the_mixture(spark, sf_small):
    """Copies of a document don't stand side by side."""
    texts = [f"text {i} of some words" for i in range(60)]
    docs = stored(documents(spark, texts, ["a"] * 9 + ["b"]), "small")
    mixed = stored(corpus_pipeline.repeat_small_sources(spark, docs, sf_small), "test")
    rows = corpus_pipeline.encode_tokens(spark, mixed, sf_small).orderBy("start").collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) > len(set(ids)) and all(a != b for a, b in zip(ids, ids[1:]))


def test_odd_documents_pass_through(spark, sf_small):
    docs = stored(documents(spark, ODD_TEXTS + ["one more text with some words"], ["a", None]), "odd")
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stored(stage(spark, docs, sf_small), "test")
    assert docs.count() >= 8
