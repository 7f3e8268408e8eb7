"""Byte-level BPE vocabularies: loading them, and token ids of texts of any kind."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

import tiktoken

VOCABULARY = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level BPE vocabularies of this family divide a text before merging."""

LONG = 10_000
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)
"""White space that the split pattern would go through one character deeper each time, until its stack is full."""


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level BPE vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    take the characters from U+0100 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


def load_encoding(definition: bytes, control: Iterable[str] = ()) -> tiktoken.Encoding:
    """Encoder of a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    Merge order must follow the ids, as it does in files that were trained in the
    usual way; the encoder then gives the same ids in a fraction of the time.
    ``control`` tokens get the ids after those of the vocabulary.
    """
    content = json.loads(definition)
    vocabulary = content["model"]["vocab"]
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): k for token, k in vocabulary.items() if token not in special}
    merged = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    order = [vocabulary["".join(pair)] for pair in merged]
    if order != sorted(order):
        raise ValueError("this vocabulary's merges do not follow its ids")
    following = 1 + max([*vocabulary.values(), *special.values()])
    special |= {token: following + k for k, token in enumerate(control)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text, in which the strings of special tokens are text like any other.

    Long white space is divided here as the split pattern divides it: all of it but
    the last character is one piece, or all of it at the end of the text.
    """
    if len(text) < LONG:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode_ordinary(text[at: run.start()])
        ids += encoding._encode_single_piece(text[run.start(): end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def encode_with_special(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text, in which the strings of special tokens stand for these tokens."""
    special = encoding.special_tokens_set
    if not any(s in text for s in special):
        return encode(encoding, text)
    ids = []
    for part in re.split("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")", text):
        if part in special:
            ids.append(encoding.encode_single_token(part))
        else:
            ids += encode(encoding, part)
    return ids
