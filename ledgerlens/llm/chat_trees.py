"""Chat conversations as prefix trees of tokens for training.

Conversations that begin with the same turns share these: a tree holds the tokens of
each turn once, depth first. Every turn (a node of the tree) knows at which position of
its conversation it starts and which stretches of the tree come before it there. A token
attends to these stretches and to its own turn up to itself, so each conversation reads
as if it stood alone.

Spark sorts the conversations by the hashes of their turns, so those with a common
beginning stand next to each other, and each task reads its share of them in order and
adds the turns that the conversation before did not have. Conversations with equal turns
are told apart by their ids in that order, so a beginning that very many conversations
share is dealt over many tasks. A tree ends after ``MAX_TOKENS`` tokens or
``MAX_CONVERSATIONS`` conversations; the next one starts again with the turns it needs.

The template writes a turn as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with another line break. Both marks are tokens of their own. A text that
holds such a mark gets a backslash after the ``<``, and one more where there are some
already, so it can be read back unchanged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.encodings import VOCABULARY, encode, load_encoding
from ledgerlens.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
MAX_TOKENS = 1 << 16
MAX_CONVERSATIONS = 1 << 10

TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)

SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
NODE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("attends", pa.list_(SPAN))])
LEAF = pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])
TREE = pa.schema([("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())), ("learned", pa.list_(SPAN)),
                  ("nodes", pa.list_(NODE)), ("conversations", pa.list_(LEAF))])
TREE_COLUMNS = ("tokens array<int>, positions array<int>, learned array<struct<start:int,end:int>>, "
                "nodes array<struct<start:int,end:int,position:int,attends:array<struct<start:int,end:int>>>>, "
                "conversations array<struct<conv_id:long,node:int>>")


def escape(text: str) -> str:
    """A text without the beginning of a mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Inverse of ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line, without the beginning of a mark."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """Inverse of ``escape_role``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Tree:
    """A prefix tree that grows by whole conversations, given in sorted order."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self.encoding = encoding
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.learned: list[dict] = []
        self.nodes: list[dict] = []
        self.leaves: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []
        """Turns of the latest conversation and their nodes."""

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many turns a conversation has in common with the latest one from the start."""
        n = 0
        while n < min(len(turns), len(self.path)) and turns[n] == self.path[n][0]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        """Append the turns that the latest conversation does not have."""
        del self.path[self.shared(turns):]
        for role, text in turns[len(self.path):]:
            attends, position = [], 0
            if self.path:
                parent = self.nodes[self.path[-1][1]]
                attends, position = list(parent["attends"]), parent["position"] + parent["end"] - parent["start"]
                if attends and attends[-1]["end"] == parent["start"]:
                    attends[-1] = {"start": attends[-1]["start"], "end": parent["end"]}
                else:
                    attends.append({"start": parent["start"], "end": parent["end"]})
            start = len(self.tokens)
            self.tokens += [self.encoding.encode_single_token(START), *encode(self.encoding, escape_role(role) + "\n")]
            first = len(self.tokens)
            self.tokens += encode(self.encoding, escape(text))
            if role == "assistant" and first < len(self.tokens):
                self.learned.append({"start": first, "end": len(self.tokens)})
            self.tokens += [self.encoding.encode_single_token(END), *self.encoding.encode_ordinary("\n")]
            self.positions += range(position, position + len(self.tokens) - start)
            self.path.append(((role, text), len(self.nodes)))
            self.nodes.append({"start": start, "end": len(self.tokens), "position": position, "attends": attends})
        self.leaves.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def row(self) -> dict:
        return dict(zip(TREE.names, (self.tokens, self.positions, self.learned, self.nodes, self.leaves)))


def _grow(shared_encoding):
    """Task function: sorted conversations to trees."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = shared_encoding.value
        tree, rows, size = Tree(encoding), [], 0
        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                turns = [(turn["role"], turn["text"]) for turn in turns]
                full = len(tree.tokens) >= MAX_TOKENS or len(tree.leaves) >= MAX_CONVERSATIONS
                if tree.leaves and (full or not tree.shared(turns)):
                    rows.append(tree.row())
                    size += len(tree.tokens)
                    tree = Tree(encoding)
                tree.add(conv_id, turns)
                if size >= MAX_TOKENS:
                    yield pa.RecordBatch.from_pylist(rows, schema=TREE)
                    rows, size = [], 0
        if tree.leaves:
            yield pa.RecordBatch.from_pylist([*rows, tree.row()], schema=TREE)

    return run


def chat_encoding(vocabulary: str) -> tiktoken.Encoding:
    """Encoder of a byte-level BPE file with the two marks of the template as further tokens."""
    with open(vocabulary, "rb") as file:
        return load_encoding(file.read(), control=(START, END))


def build_trees(conversations: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Prefix trees of ``conversations`` (``conv_id`` bigint, ``turn`` bigint, ``role`` and ``text`` string).

    Columns of a tree: ``tokens``; ``positions``, one for each token; ``learned``, the
    stretches that the loss counts, which are the texts of role ``assistant``; ``nodes``,
    one for each turn, with its stretch of tokens, its first position and the stretches
    before it that it ``attends``; and ``conversations``, with the node of the last turn
    of each.

    Turns come in the order of ``turn``, null first, and equal ones by role and text. A
    null role or text is an empty one, repeated rows are repeated turns, and all rows
    without ``conv_id`` form one conversation. Further columns are ignored. A single
    conversation must fit in one task, whatever its length.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(encoding)
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    ordered = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t.role, t.text)))
    ordered = ordered.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias(
        "turns")).mapInArrow(_grow(shared), TREE_COLUMNS)


def _read(shared_encoding):
    """Task function: trees to the conversations in them."""
    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        ("formatted", pa.string()), ("learned_text", pa.string())])

    def read(tree: dict, leaf: dict, learned: np.ndarray, encoding: tiktoken.Encoding) -> dict:
        node = tree["nodes"][leaf["node"]]
        spans = [*node["attends"], node]
        tokens = np.concatenate([tree["tokens"][s["start"]: s["end"]] for s in spans])
        counted = np.concatenate([learned[s["start"]: s["end"]] for s in spans])
        edges = np.flatnonzero(np.diff(counted, prepend=False, append=False))
        formatted = encoding.decode_bytes(tokens.tolist()).decode()
        return {"conv_id": leaf["conv_id"], "formatted": formatted,
                "turns": [{"role": unescape_role(role), "text": unescape(text)} for role, text in TURN.findall(formatted)],
                "learned_text": "".join(unescape(encoding.decode_bytes(tokens[a:b].tolist()).decode())
                                        for a, b in zip(edges[::2], edges[1::2]))}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, rows, size = shared_encoding.value, [], 0
        for batch in batches:
            for k in range(batch.num_rows):
                tree = {name: batch.column(name)[k].as_py() for name in ("learned", "nodes", "conversations")}
                tree["tokens"] = batch.column("tokens")[k].values.to_numpy()
                learned = np.zeros(len(tree["tokens"]), bool)
                for span in tree["learned"]:
                    learned[span["start"]: span["end"]] = True
                for leaf in tree["conversations"]:
                    rows.append(read(tree, leaf, learned, encoding))
                    size += len(rows[-1]["formatted"])
                    if size >= 1 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def read_conversations(trees: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """``conv_id``, ``turns`` (role and text), ``formatted`` text and ``learned_text`` of all conversations in ``trees``."""
    shared = trees.sparkSession.sparkContext.broadcast(encoding)
    return trees.mapInArrow(
        _read(shared), "conv_id long, turns array<struct<role:string,text:string>>, formatted string, learned_text string")


def summarize_conversations(conversations: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Write ``conversations`` as trees, read them back, and digest each one's turns and what its loss counts."""
    encoding = chat_encoding(os.path.join(tokenizer_dir, VOCABULARY))
    found = read_conversations(materialize(build_trees(conversations, encoding)), encoding)
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
