"""Finding passages of evaluation benchmarks in training documents, small edits included.

If a passage with at most k edits is cut into k + 1 pieces, one piece at least is
unchanged.  All pieces of all items go into one Aho-Corasick automaton, which finds them
in a single pass over a document; around each hit the whole item is compared by Myers'
bit-parallel edit distance.  Short items must also begin and end with a word, where words
are written with spaces between them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

EDIT_SHARE = 0.05
MIN_CHARS = 40
ITEM_CHARS_AT_ONCE = 16_000_000
NOT_WORDS = re.compile(r"[\W_]+")
#: Scripts that put no spaces between words.
UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")


class Match(NamedTuple):
    item: int
    edits: int
    passage: str


def normal(text: str | None) -> str:
    """Lower-case words with single spaces, so that case, punctuation and line breaks hide nothing."""
    return NOT_WORDS.sub(" ", (text or "").lower()).strip()


def closest(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into some part of ``text``, and where that part ends (Myers 1999)."""
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, edits = full, 0, len(pattern)
    best = edits, 0
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(across | plus) & full, plus & across
        edits += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        vertical = equal | minus
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if edits < best[0]:
            best = edits, end
    return best


def whole_words(item: str) -> str:
    """The normal form ``item`` with a space at each end where its script has spaces between words."""
    before, after = ("" if UNSPACED.match(char) else " " for char in (item[0], item[-1]))
    return before + item + after


class Matcher:
    """Finds items in texts; ``items`` are normal forms, those under ``min_chars`` characters match as whole words only."""

    def __init__(self, items: list[str], edit_share: float, min_chars: int) -> None:
        self.items = [whole_words(item) if len(item) < min_chars else item for item in items]
        self.budget = [int(len(item) * edit_share) for item in items]  # the spaces do not count
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, (item, budget) in enumerate(zip(self.items, self.budget, strict=True)):
            cuts = [len(item) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[item[a:b]].append((i, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> Iterator[Match]:
        """The closest passage for each item found within its budget."""
        if not self.items:
            return
        text = f" {normal(text)} "  # the first and last word have boundaries, too
        starts: dict[int, list[int]] = defaultdict(list)
        for last, places in self.automaton.iter(text):
            for i, offset in places:
                starts[i].append(last + 1 - offset)
        for i, found in starts.items():
            if match := self._closest(i, sorted(set(found)), text):
                yield match

    def _closest(self, i: int, starts: list[int], text: str) -> Match | None:
        item, budget, best = self.items[i], self.budget[i], None
        a = 0
        while a < len(starts):
            b = a  # starts close together share one comparison
            while b + 1 < len(starts) and starts[b + 1] - starts[b] <= 2 * budget:
                b += 1
            window = text[max(0, starts[a] - budget) : starts[b] + len(item) + budget]
            if item in window:
                return Match(i, 0, item.strip())
            edits, end = closest(item, window)
            if edits <= budget and (best is None or edits < best.edits):
                best = Match(i, edits, window[max(0, end - len(item)) : end].strip())
            a = b + 1
        return best


def _items_at_once(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and normal texts of all items with words, in portions that fit a task's memory."""
    portions = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS_AT_ONCE))
    for i in range(portions):
        rows = [(r.item_id, normal(r.text)) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(portions)) == i).select("item_id", "text").collect()]
        rows = [r for r in rows if r[1]]
        yield [r[0] for r in rows], [r[1] for r in rows]


def _search(held: Broadcast, id_type: pa.DataType, edit_share: float, min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function for ``mapInArrow``: the matches of (doc_id, text) rows with the (ids, normal texts) in ``held``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = held.value
        matcher = Matcher(texts, edit_share, min_chars)
        for batch in batches:
            found = [(doc, ids[m.item], m.edits, m.passage) for doc, text in zip(batch["doc_id"], batch["text"], strict=True) for m in matcher.find(text.as_py())]
            if found:
                docs, items, edits, passages = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d.as_py() for d in docs], batch["doc_id"].type), pa.array(items, id_type), pa.array(edits, pa.int32()), pa.array(passages, pa.string())],
                    names=["doc_id", "item_id", "edits", "passage"],
                )

    return search


def find_passages(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents (doc_id, text) that hold a text of ``items`` (item_id, text).

    Returns a row for each document row and item found: doc_id, item_id, edits (insertions,
    deletions and replacements, at most ``edit_share`` of the item's length) and passage (the
    closest one found, in lower-case words).  Items whose words make fewer than ``min_chars``
    characters must stand there as whole words, as parts of words resemble them by chance; in scripts
    without spaces they may stand anywhere.  Null or empty texts match nothing.
    Items are a small set beside the documents; a large set is searched in several passes.
    """
    id_kind = items.schema["item_id"].dataType
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    found = None
    for ids, texts in _items_at_once(items):
        search = _search(docs.sparkSession.sparkContext.broadcast((ids, texts)), to_arrow_type(id_kind), edit_share, min_chars)
        part = docs.select("doc_id", "text").mapInArrow(search, f"doc_id {doc_type}, item_id {id_kind.simpleString()}, edits int, passage string")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE, min_chars: int = MIN_CHARS) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds none of the ``items``, by the rules of ``find_passages``."""
    for _, texts in _items_at_once(items):
        docs = docs.where(_clean(docs.sparkSession.sparkContext.broadcast(texts), edit_share, min_chars)("text"))
    return docs


def _clean(held: Broadcast, edit_share: float, min_chars: int) -> Callable[[str], Column]:
    """Column function: whether a text holds none of the normal texts in ``held``."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(held.value, edit_share, min_chars)
        for batch in batches:
            yield batch.map(lambda text: next(matcher.find(text), None) is None).astype(bool)

    return clean
