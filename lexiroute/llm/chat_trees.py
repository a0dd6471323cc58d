"""Format conversations for training, with turns that several of them share written once.

Conversations that begin with the same turns form a prefix tree.  Sorting them by their turns
walks the trees depth first, so a turn is written when the conversation before it does not
have it.  A pack holds the text of many turns.  Each turn has the position of its first
character in its own conversation, and the intervals of the pack that it may attend to: the
turns before it in the conversation.  A tree that is larger than a pack goes on in the next
one, which repeats the turns it still needs."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK_CHARS = 1 << 20
TRAINED_ROLE = "assistant"

#: Strings that steer this template or common others start like this, and take one more
#: backslash after their first character when they occur in a text.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>)")
ESCAPED = re.compile(r"([<\[])(\\*)\\(\||/?s>|/?INST\]|</?SYS>)")
TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.S)

_PACK = ("text string, turns array<struct<start:int,end:int,position:int,attends:array<int>>>, loss array<int>, "
         "conversations array<struct<conv_id:long,turn:int>>")
_TURN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("attends", pa.list_(pa.int32()))])
_CONVERSATION_TYPE = pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())])


def escaped(text: str) -> str:
    return CONTROL.sub(r"\1\2\\\3", text)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


class _Pack:
    """Text written so far; ``path`` has the turns of the last conversation, each with its number,
    the end of its position range and the intervals from the conversation's start to its end."""

    def __init__(self):
        self.parts, self.size, self.turns, self.loss, self.conversations, self.path = [], 0, [], [], [], []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            _, _, position, attends = self.path[-1] if self.path else (None, None, 0, [])
            head, body = f"<|turn|>{escaped(role)}<|says|>", escaped(text)
            start, end = self.size, self.size + len(head) + len(body) + len("<|end|>")
            if role == TRAINED_ROLE:
                self.loss += [start + len(head), start + len(head) + len(body)]
            self.turns.append({"start": start, "end": end, "position": position, "attends": attends})
            through = attends[:-1] + [end] if attends and attends[-1] == start else attends + [start, end]
            self.path.append(((role, text), len(self.turns) - 1, position + end - start, through))
            self.parts += [head, body, "<|end|>"]
            self.size = end
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][1]})

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(["".join(self.parts)]), pa.array([self.turns], pa.list_(_TURN_TYPE)), pa.array([self.loss], pa.list_(pa.int32())),
             pa.array([self.conversations], pa.list_(_CONVERSATION_TYPE))], ["text", "turns", "loss", "conversations"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = _Pack()
    for batch in batches:
        for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
            if pack.size >= PACK_CHARS:
                yield pack.row()
                pack = _Pack()
            pack.add(conv_id, [(t["role"], t["text"]) for t in turns.as_py()])
    if pack.conversations:
        yield pack.row()


def packed_conversations(turns: DataFrame) -> DataFrame:
    """Packs of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``text``; its ``turns`` with ``start``, ``end``, first ``position`` and ``attends``
    (starts and ends of earlier intervals in turn); ``loss``, the intervals to train on;
    ``conversations`` with the number of their last turn.  Null roles and texts count as empty.
    Rows with the same turn number are ordered by role and text; a null ``conv_id`` is a
    conversation of its own."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    path = F.transform("turns", lambda t: F.xxhash64(t.role, t.text))
    return (turns.groupBy("conv_id").agg(ordered.alias("turns")).withColumn("path", path)
                 .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                 .select("conv_id", "turns").mapInArrow(_packed, _PACK))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch.to_pylist():
            text, loss, out = pack["text"], pack["loss"], []
            for c in pack["conversations"]:
                last = pack["turns"][c["turn"]]
                spans = last["attends"] + [last["start"], last["end"]]
                formatted = "".join(text[a:b] for a, b in zip(spans[::2], spans[1::2]))
                trained = []
                for a, b in zip(spans[::2], spans[1::2]):
                    k = bisect_left(loss, a)
                    while k < len(loss) and loss[k] < b:
                        trained.append(text[loss[k]: loss[k + 1]])
                        k += 2
                out.append({"conv_id": c["conv_id"], "formatted": formatted, "trained": "".join(map(unescaped, trained)),
                            "turns": [{"role": unescaped(r), "text": unescaped(t)} for r, t in TURN.findall(formatted)]})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("conv_id", pa.int64()), ("formatted", pa.string()), ("trained", pa.string()),
                ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]))


def read_conversations(packs: DataFrame) -> DataFrame:
    """Each conversation as its last turn sees it: ``conv_id``, the ``formatted`` text, the text
    ``trained`` on, and its ``turns``, both without escapes."""
    return packs.mapInArrow(_unpacked, "conv_id long, formatted string, trained string, turns array<struct<role:string,text:string>>")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report what the packs hold of each."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_conversations(packed_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
