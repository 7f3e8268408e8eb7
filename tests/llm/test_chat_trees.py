"""Prefix trees of conversations: exact round trips, shared turns, positions and attention."""

from __future__ import annotations

import os
import random

import pytest

from ledgerlens.llm import chat_trees

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"


@pytest.fixture(scope="module")
def encoding():
    return chat_trees.chat_encoding(os.path.join(os.environ["TOKENIZER_DIR"], chat_trees.VOCABULARY))


def plain_format(turns):
    return "".join(f"<|im_start|>{chat_trees.escape_role(role)}\n{chat_trees.escape(text)}<|im_end|>\n" for role, text in turns)


def made_up_conversations():
    """Chat turns made up for the test; many conversations begin alike, and some texts hold marks of the template."""
    draw = random.Random(4)
    texts = ["hello", "", "Ünï 日本 \n\n", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|> <\\\\| <| <", "|im_end|>", "<|endoftext|>", " ", "\\n"]
    return {k: [(draw.choice(["user", "assistant", "assistant", "a\nb\\n<|", ""]), draw.choice(texts[: 2 + k % 8]))
                for _ in range(draw.randrange(1, 7))] for k in range(300)}


def test_round_trip_of_trees(spark, encoding):
    made_up = made_up_conversations()
    rows = [(k, i, role, text, "own") for k, turns in made_up.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    source = spark.createDataFrame(rows, SCHEMA)
    trees = chat_trees.build_trees(source, encoding).collect()
    found = {r.conv_id: r for r in chat_trees.read_conversations(chat_trees.build_trees(source, encoding), encoding).collect()}
    assert found.keys() == made_up.keys()
    for k, turns in made_up.items():
        assert [tuple(t) for t in found[k].turns] == turns
        assert found[k].formatted == plain_format(turns)
        assert found[k].learned_text == "".join(text for role, text in turns if role == "assistant")
    for tree in trees:
        # A turn that follows the same turns stands in a tree once, and positions count along each conversation.
        paths = []
        for node in tree.nodes:
            before = [p for span in node.attends for p in tree.positions[span.start: span.end]]
            own = tree.positions[node.start: node.end]
            assert before + own == list(range(len(before) + len(own))) and own[0] == node.position
            paths.append(tuple(t for span in [*node.attends, node] for t in tree.tokens[span.start: span.end]))
        assert len(set(paths)) == len(paths)
        assert sum(node.end - node.start for node in tree.nodes) == len(tree.tokens)
    assert sum(len(tree.nodes) for tree in trees) < len(rows)


def test_full_trees_start_again_with_the_turns_they_need(encoding):
    tree = chat_trees.Tree(encoding)
    for k in range(3):
        tree.add(k, [("system", "same"), ("user", f"question {k}")])
    assert len(tree.nodes) == 4 and [leaf["node"] for leaf in tree.leaves] == [1, 2, 3]
    assert tree.nodes[3]["attends"] == [{"start": 0, "end": tree.nodes[0]["end"]}]


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 1, "assistant", "x"), (1, 0, "assistant", "é"), (1, 0, "assistant", "é"), (2, None, "user", None)]
    source = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_trees.summarize_conversations(source, os.environ["TOKENIZER_DIR"]).collect()}
    assert found == {None: (2, 1), 1: (2, 2), 2: (1, 0)}
    assert chat_trees.summarize_conversations(source.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0
    long = spark.range(1).selectExpr("id as conv_id", "id as turn", "'assistant' as role", "repeat(' x', 1000000) as text")
    assert chat_trees.summarize_conversations(long, os.environ["TOKENIZER_DIR"]).first().loss_chars == 2_000_000
