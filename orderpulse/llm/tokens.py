"""Fast token ids under byte-level BPE tokenizer files.

The files are those of the ``tokenizers`` library. Their merge tables are run
by ``tiktoken``, which gives the same ids several times faster; anything
outside the plain cases handled here goes to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
import string

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words a task remembers (about 70 MB). Then it forgets all but the short
#: ones, which make up most of any text.
MEMO_WORDS = 300_000
SHORT_WORD = 6
#: How GPT-2 style tokenizers cut a text before merging.
BYTE_LEVEL_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands for the end of a word; no word that is encoded here holds it.
WORD_END = b"\x00"


def tokenizer_path(name: str) -> str:
    """``name`` inside the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("give the tokenizer's path, or set TOKENIZER_DIR to the folder holding it")
    return os.path.join(folder, name)


def tokenizer_text(path: str) -> str:
    """The tokenizer file's contents, to be sent to tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes are
    written as the code points from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_table(tokenizer: str, cuts: str) -> tiktoken.Encoding:
    """The tokenizer's merges; token ids are in merge order, so they serve as ranks."""
    spec = json.loads(tokenizer)
    byte, end = _byte_of_letter(), spec["model"].get("end_of_word_suffix") or ""
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {}
    for token, rank in spec["model"]["vocab"].items():
        if token not in special:
            closes = bool(end) and token.endswith(end)
            letters = token[: -len(end)] if closes else token
            ranks[bytes(map(byte.__getitem__, letters)) + WORD_END * closes] = rank
    return tiktoken.Encoding("merges", pat_str=cuts, mergeable_ranks=ranks, special_tokens=special)


class SpacedWordIds(dict):
    """Ids (little-endian, four bytes each) of words under a tokenizer that drops white space.

    Such a tokenizer lower-cases, cuts runs of letters, and lets no token cross
    a space, so a text is the sum of its words and each distinct word is
    encoded once. Latin letters followed by any ASCII marks are two runs for
    the merge table; any other word goes through the tokenizer.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.merges = merge_table(tokenizer, r"[^\x00]+\x00").encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            for long in [w for w in self if len(w) > SHORT_WORD]:
                del self[long]
            if len(self) > MEMO_WORDS // 2:
                self.clear()
        body = word.rstrip(string.punctuation)
        run = body.lower() if body.isascii() else self.normalize(body)
        if run.isalpha() and max(run) < "ɐ":
            marks = word[len(body) :]
            ids = self.merges(f"{run}\0{marks}\0" if marks else f"{run}\0")
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = packed = np.array(ids, dtype="<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
