"""Token ids of whole texts with a public tokenizer file.

Byte-pair encoding never merges across words, so a text's ids are the ids of
its space-separated pieces in a row.  The encoder remembers the ids of pieces
it has seen and sends only new ones to the ``tokenizers`` library, many at a
time with a special token between them.  Texts in which white space meets
white space are encoded whole, because there the pieces are not independent.
Where the tokenizer drops all white space and ignores case, texts are cut at line
breaks and tabs too, runs of white space need no care, and a word is encoded once
for all its spellings with capitals or with signs at the end.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

MEMO_PIECES = 1_000_000
BLOCK_CHARS = 500_000
# Splits a text into words, digits and signs, and drops the white space between.
SPACELESS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Small letters that neither case nor composition changes, and signs that never join them.
# The final sigma is left out: what it stands for depends on who lowers the case.
LETTERS = "a-zß-öø-ÿα-ρσ-ωа-я"
WORD = re.compile(f"([{LETTERS}]+)([!-/:-@\\[-`{{-~]*)")


def _only_words(tokenizer: Tokenizer) -> bool:
    """Whether tokens are parts of words: white space is part of none, and case
    makes no difference."""
    steps = json.loads(tokenizer.to_str())
    normal, split = ((step or {}).get(name, [step or {}]) for step, name in (
        (steps["normalizer"], "normalizers"), (steps["pre_tokenizer"], "pretokenizers")))
    return (all(n.get("type") in (None, "NFC", "Lowercase") or n.get("pattern") == {"Regex": r"\s+"}
                and n.get("content") == " " for n in normal)
            and any(n.get("type") == "Lowercase" for n in normal)
            and not any(WORD.fullmatch(t["content"].lower()) for t in steps["added_tokens"])
            and split[0].get("pattern") == {"Regex": SPACELESS}
            and split[0]["behavior"] == "Removed" and split[0]["invert"]
            and [(s["type"], s.get("add_prefix_space"), s.get("use_regex")) for s in split[1:]]
            == [("ByteLevel", False, False)])


class _Memo(dict):
    """Ids of words, worked out when first asked for; starts anew once it is full."""

    def __init__(self, ids_of: Callable[[str], bytes]):
        super().__init__()
        self._ids_of = ids_of

    def __missing__(self, word: str) -> bytes:
        ids = self._ids_of(word)
        if len(self) >= MEMO_PIECES:
            self.clear()
        self[word] = ids
        return ids


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()
                   if t.special}
        self._mark, self._mark_id = max(special.items(), key=lambda item: item[1], default=("", -1))
        self._words = _Memo(self._word) if _only_words(self._tokenizer) else None
        if self._words is not None:
            self._model, split = self._tokenizer.model, self._tokenizer.pre_tokenizer
            self._symbols = {ord(c): split.pre_tokenize_str(c)[0][0]
                             for c in map(chr, range(0x500)) if WORD.fullmatch(c)}
        self._inner: dict[str, bytes] = {}
        self._first: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _segments(self, segments: list[str]) -> list[bytes]:
        """Ids of each segment encoded on its own."""
        if not segments:
            return []
        if self._words is not None:
            return [self._letters(s) if s.isalpha() and WORD.fullmatch(s) else self._whole([s])[0]
                    for s in segments]
        if not self._mark:
            return self._whole(segments)
        joined = self._mark + self._mark.join(segments)
        ids = np.frombuffer(self._whole([joined])[0], "<u4")
        starts = np.flatnonzero(ids == self._mark_id)
        if len(starts) != len(segments):
            return self._whole(segments)
        packed = ids.tobytes()
        ends = [*(starts[1:] * 4).tolist(), len(packed)]
        return [packed[a:b] for a, b in zip((starts * 4 + 4).tolist(), ends)]

    def _learn(self, memo: dict[str, bytes], pieces: set[str], lead: str) -> dict[str, bytes]:
        """``memo`` with the new pieces; a separate table once it is full."""
        new = list(pieces.difference(memo))
        found = dict(zip(new, self._segments([lead + p for p in new])))
        if len(memo) + len(new) <= MEMO_PIECES:
            memo.update(found)
            return memo
        return {p: found[p] if p in found else memo[p] for p in pieces}

    def _letters(self, word: str) -> bytes:
        """Ids of a word of small letters: it is one unit to the model."""
        ids = [t.id for t in self._model.tokenize(word.translate(self._symbols))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """Ids of a word, from those of its letters and of the signs at its end."""
        parts = WORD.fullmatch(word.lower())
        if parts and parts[1] != word:
            return self._words[parts[1]] + self._words[parts[2]]
        return self._segments([word])[0]

    def _block(self, texts: list[str]) -> list[bytes]:
        if self._words is not None:
            return [b"".join(map(self._words.__getitem__, t.replace("\n", " ").replace("\t", " ").split(" ")))
                    for t in texts]
        split = [t.split(" ") for t in texts]
        inner: set[str] = set()
        for pieces in split:
            inner.update(pieces[1:])
        loose = {p for p in inner if not p or p[0].isspace() or p[-1].isspace()}
        whole = [i for i, p in enumerate(split)
                 if len(p) > 1 and (not p[0] or p[0][-1].isspace() or not loose.isdisjoint(p[1:]))]
        for i in whole:
            split[i] = [""]
        firsts = self._learn(self._first, {p[0] for p in split}, "")
        table = self._learn(self._inner, inner - loose, " ")
        out = [firsts[p[0]] + b"".join(map(table.__getitem__, p[1:])) for p in split]
        for i, ids in zip(whole, self._whole([texts[i] for i in whole])):
            out[i] = ids
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, the same as encoding it whole without added
        special tokens."""
        out, block, size = [], [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARS:
                out += self._block(block)
                block, size = [], 0
        return out + self._block(block) if block else out


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of ``path``, kept for the life of a Python worker."""
    return PieceEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """File ``name`` in ``folder`` (default: environment ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
