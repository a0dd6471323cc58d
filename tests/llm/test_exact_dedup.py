import hashlib
from collections import defaultdict

from lexiroute.llm.exact_dedup import content_chunks, exact_duplicates, verified_seed
from tests.llm.rows import DOC_SCHEMA, ODD_TEXTS, documents


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[lower(t)].append(i)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for i in g)


def test_matches_grouping_by_text(spark):
    long = "One sentence. " * 900
    texts = ODD_TEXTS + [long, long.upper(), long + "!", "É", "é", "A", "b", "B"]
    docs = documents(spark, texts)
    got = sorted(tuple(r) for r in exact_duplicates(docs.withColumn("row", docs.doc_id).withColumn("id", docs.text)).collect())
    assert got == expected(list(enumerate(texts)))


def test_weak_digests_are_caught_and_replaced(spark):
    texts = ["one", "two", "three", "four", "five", "One", "six"]
    docs = documents(spark, texts)
    assert verified_seed(docs, bits=3) > 0
    got = sorted(tuple(r) for r in exact_duplicates(docs, bits=3).collect())
    assert got == expected(list(enumerate(texts)))


def test_repeated_rows_keep_one_and_null_ids_lose(spark):
    docs = spark.createDataFrame([(7, "x", "en", "a", 1), (7, "x", "en", "a", 1), (None, "x", None, None, None)], DOC_SCHEMA)
    rows = exact_duplicates(docs).collect()
    assert [r.keep_id for r in rows] == [7, 7, 7] and sum(r.kept for r in rows) == 1
    assert all(r.doc_id == 7 for r in rows if r.kept)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_chunks_join_to_the_text_and_follow_content(spark):
    text = "".join(f"Sentence number {i} of this text.\n" for i in range(600))
    rows = documents(spark, [text, "An insertion at the start. " + text, "y" * 9000]).select(content_chunks("text").alias("c"), "text").collect()
    assert all("".join(r.c) == r.text for r in rows)
    assert len(set(rows[0].c) & set(rows[1].c)) > len(rows[0].c) // 2
