from collections import defaultdict

from lexiroute.llm import chat_trees
from lexiroute.llm.chat_trees import escaped, packed_conversations, read_conversations, unescaped

# Made-up chat turns; many contain control strings on purpose.
NASTY = ["<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "[\\\\INST]", "<|turn|>user<|says|>", "", None, "é😀", "a\\", "<", "|>", "<<SYS>>"]
SCHEMA = "conv_id long, turn long, role string, text string"


def rows():
    out = [(i, t, ["user", "assistant"][t % 2], f"shared {i % 3 if t < 2 else i} {NASTY[(i + t) % len(NASTY)] if t else ''}")
           for i in range(30) for t in range(i % 6 + 1)]
    out += [(100, t, "assistant", x) for t, x in enumerate(NASTY)] + [(101, t, x, "role") for t, x in enumerate(NASTY)]
    return out + [(102, 0, "user", "b"), (102, 0, "user", "a"), (102, 0, "user", "a"), (None, None, None, None)]


def test_escapes_are_reversible():
    for text in filter(None, NASTY + ["".join(map(str, NASTY)) * 2]):
        assert unescaped(escaped(text)) == text and "<|" not in escaped(text)


def test_conversations_read_back(spark, monkeypatch):
    docs = spark.createDataFrame(rows(), SCHEMA)
    want = defaultdict(list)
    for c, _, role, text in sorted(rows(), key=lambda r: (r[0] or 0, r[1] or 0, r[2] or "", r[3] or "")):
        want[c].append((role or "", text or ""))
    got = {r.conv_id: r for r in read_conversations(packed_conversations(docs.withColumn("path", docs.turn))).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    assert all(r.trained == "".join(t for role, t in want[c] if role == "assistant") for c, r in got.items())
    assert packed_conversations(docs.limit(0)).count() == 0


def test_shared_turns_are_written_once_with_positions(spark):
    turns = [(i, t, "user", x) for i, path in enumerate(["ab", "abc", "abd", "ae", "ab"]) for t, x in enumerate(path)]
    packs = packed_conversations(spark.createDataFrame(turns, SCHEMA).coalesce(1)).collect()
    pack = max(packs, key=lambda p: len(p.turns))
    assert sum(len(p.turns) for p in packs) >= 5
    for t in pack.turns:
        assert t.position == sum(b - a for a, b in zip(t.attends[::2], t.attends[1::2]))
        assert all(b <= t.start for b in t.attends) and t.attends == sorted(t.attends)


def test_pack_splits_repeat_what_they_need():
    pack = chat_trees._Pack()
    for i, path in enumerate(["ab", "abc", "abd", "ae"]):
        pack.add(i, [("user", x) for x in path])
    assert len(pack.turns) == 5 and [c["turn"] for c in pack.conversations] == [1, 2, 3, 4]
