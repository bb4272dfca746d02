"""Fast, exact byte-level BPE encoding of whole texts inside Spark tasks.

Byte-level BPE never merges across the boundary between a non-space character
and a single space that another non-space character follows.  Text is therefore
cut there, each distinct piece is encoded once by the ``tokenizers`` library, and
texts are put together from the remembered pieces.  The ids equal those of the
library on the whole text, at a fraction of its time, and a very long text needs
no more memory than its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

import numpy as np

DOUBLE_SPACE = re.compile(r"\s\s")
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
SPACE = "\u0120"  # how byte-level vocabularies write a space
BYTE_BPE_FILE = "byte_bpe_50k.json"


def default_tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)


class _Pieces(dict):
    """Piece -> number; a new piece gets the next number and waits in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class _Table:
    """Token ids of numbered pieces, back to back, with the character each token ends at."""

    AT_ONCE = 50_000

    def __init__(self, tokenizer, lead: str, spaced: np.ndarray) -> None:
        self.tokenizer, self.lead, self.spaced, self.pieces = tokenizer, lead, spaced, _Pieces()
        self.characters = 0
        self.start = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(0, np.int32)

    def encode_new(self, spans: bool) -> None:
        new, self.pieces.new = self.pieces.new, []
        self.characters += sum(map(len, new))
        for i in range(0, len(new), self.AT_ONCE):
            self._add(new[i : i + self.AT_ONCE], spans)

    def _add(self, new: list[str], spans: bool) -> None:
        text = self.lead + self.lead.join(new)
        if self.lead and text.count(" ") == len(new):
            # One text whose tokens with a leading space are where the pieces start.
            found = self.tokenizer.encode_batch([text], add_special_tokens=False)[0] if spans else self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            ids = np.array(found.ids, np.uint32)
            opening = np.flatnonzero(self.spaced[ids])
            starts = np.append(opening, len(ids))
            if spans:
                length = np.fromiter(map(len, new), np.int64, len(new)) + 1
                ends = np.array([end for _, end in found.offsets], np.int64) - np.repeat(np.cumsum(length) - length, np.diff(starts))
        else:
            encode = self.tokenizer.encode_batch if spans else self.tokenizer.encode_batch_fast
            found = encode([self.lead + p for p in new], add_special_tokens=False)
            ids = np.array([i for e in found for i in e.ids], np.uint32)
            starts = np.append(0, np.cumsum([len(e.ids) for e in found]))
            if spans:
                ends = np.array([end for e in found for _, end in e.offsets], np.int64)
        self.ids = np.concatenate([self.ids, ids])
        self.start = np.concatenate([self.start, self.start[-1] + starts[1:]])
        if spans:
            self.ends = np.concatenate([self.ends, ends.astype(np.int32)])


class TextEncoder:
    """Encodes lists of texts with the vocabulary in ``path``.

    ``remember`` bounds the characters of the pieces kept in memory; beyond it the
    encoder starts anew.  Text without spaces has long pieces, so their number bounds nothing.
    """

    def __init__(self, path: str, remember: int = 2_500_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remember = remember
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == SPACE]] = True
        self._forget()

    def _forget(self) -> None:
        self.first, self.later = _Table(self.tokenizer, "", self.spaced), _Table(self.tokenizer, " ", self.spaced)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids back to back, and the number of tokens of each text (null counts as empty)."""
        ids, sizes, _ = self._encode(texts, spans=False)
        return ids, sizes

    def encode_spans(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``encode``, with the character position at which each token ends in its text."""
        return self._encode(texts, spans=True)

    def _encode(self, texts: Sequence[str | None], spans: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self.first.characters + self.later.characters > self.remember:
            self._forget()
        first, later = self.first.pieces, self.later.pieces
        numbers, words, lengths = [], np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts):
            pieces = SAFE_CUT.split(text or "") if DOUBLE_SPACE.search(text or "") else (text or "").split(" ")
            words[i] = len(pieces)
            numbers.append(~first[pieces[0]])  # below zero: numbered in the table of first pieces
            numbers.extend(map(later.__getitem__, pieces[1:]))
            if spans:
                lengths.extend(map(len, pieces))
        self.first.encode_new(spans)
        self.later.encode_new(spans)
        number = np.array(numbers, np.int64)
        opening = np.flatnonzero(number < 0)
        offset = self.later.start[-1]
        begin = np.empty(len(number), np.int64)
        size = np.empty(len(number), np.int64)
        inner = number >= 0
        begin[inner], size[inner] = self.later.start[number[inner]], np.diff(self.later.start)[number[inner]]
        head = ~number[opening]
        begin[opening], size[opening] = self.first.start[head] + offset, np.diff(self.first.start)[head]
        before = np.cumsum(size) - size
        at = np.repeat(begin - before, size) + np.arange(int(size.sum()))
        ids = np.concatenate([self.later.ids, self.first.ids])[at]
        sizes = np.add.reduceat(size, opening) if len(opening) else np.zeros(0, np.int64)
        if not spans:
            return ids, sizes, np.zeros(0, np.int64)
        length = np.array(lengths, np.int64) + 1  # a later piece has its space in front
        length[opening] -= 1
        position = np.cumsum(length) - length
        position -= np.repeat(position[opening], words)
        ends = np.concatenate([self.later.ends, self.first.ends])[at] + np.repeat(position, size)
        return ids, sizes, ends
