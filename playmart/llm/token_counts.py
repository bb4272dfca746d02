"""Counting tokens by section of a document.

Encoding each section alone gives too many tokens, as some span a boundary.  Here every
document is encoded once as a whole, and each token is credited to a section by where its
characters lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.encoding import TextEncoder, default_tokenizer_file

RULES = ("first", "last", "most")
DOCS_AT_ONCE = 500


def token_count(tokenizer: str | None = None) -> Callable[[Column | str], Column]:
    """Column function: the tokens of a text; null or empty text has none.

    ``tokenizer`` is the path of a byte-level BPE file on every machine, by default the one in the
    folder that TOKENIZER_DIR names.
    """
    path = tokenizer or default_tokenizer_file()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextEncoder(path)
        for whole in batches:
            sizes = np.zeros(len(whole), np.int64)
            for at in range(0, len(whole), DOCS_AT_ONCE):
                _, sizes[at : at + DOCS_AT_ONCE] = encoder.encode(list(whole[at : at + DOCS_AT_ONCE]))
            yield pd.Series(sizes)

    return count


def line_starts(text: str) -> list[int]:
    """Sections that are lines, each with the line feed that ends it."""
    starts, at = [0], text.find("\n")
    while at >= 0:
        starts.append(at + 1)
        at = text.find("\n", at + 1)
    return starts


def owners(begin: np.ndarray, end: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """For each token, with characters ``begin`` to ``end``, the section (index in ``starts``) it counts for."""
    first = np.searchsorted(starts, begin, side="right") - 1
    if rule == "first":
        return first
    last = np.searchsorted(starts, end - 1, side="right") - 1
    if rule == "last":
        return last
    best, most = first.copy(), np.zeros(len(begin), np.int64)
    stops = np.append(starts[1:], np.iinfo(np.int64).max)
    for step in range(int((last - first).max(initial=0)) + 1):
        section = np.minimum(first + step, last)
        held = np.minimum(end, stops[section]) - np.maximum(begin, starts[section])
        best, most = np.where(held > most, section, best), np.maximum(held, most)
    return best


def section_tokens(docs: DataFrame, sections: Callable[[str], list[int]] = line_starts, rule: str = "first", tokenizer: str | None = None) -> DataFrame:
    """Tokens of each section of each document (doc_id, text).

    ``sections`` gives the increasing positions at which a text's sections start, 0 first.  A token
    that crosses a boundary counts once: for the section of its ``first`` or ``last`` character, or
    the one with ``most`` of its characters (the earlier, if equal).  The counts of a document
    therefore add up to the tokens of its whole text.  ``tokenizer`` is the path of a byte-level BPE
    file on every machine, by default the one in the folder that TOKENIZER_DIR names.

    Returns doc_id, section (from 0), start and n_chars (of the section in the text) and n_tokens.
    Null or empty text is one section without tokens.  Rows are independent of each other, so nothing
    is shuffled, and repeated rows give repeated results.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    path = tokenizer or default_tokenizer_file()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(path)
        for whole in batches:
            for at in range(0, len(whole), DOCS_AT_ONCE):
                batch = whole.slice(at, DOCS_AT_ONCE)
                texts = [text or "" for text in batch["text"].to_pylist()]
                _, sizes, ends = encoder.encode_spans(texts)
                starts = [np.array(sections(text), np.int64) for text in texts]
                width = np.array([len(s) for s in starts])
                length = np.array([len(text) for text in texts])
                # All documents on one line of characters, so that one search places all tokens; each gets a
                # character more, which keeps the start of an empty document apart.
                shift = np.cumsum(length + 1) - length - 1
                start = np.concatenate(starts) + np.repeat(shift, width)
                end = ends + np.repeat(shift, sizes)
                begin = np.minimum(np.concatenate([[0], end[:-1]]), end - 1)  # tokens of one character's bytes share it
                opening = (np.cumsum(sizes) - sizes)[sizes > 0]
                begin[opening] = shift[sizes > 0]
                tokens = np.bincount(owners(begin, end, start, rule), minlength=len(start))
                number = np.arange(len(start)) - np.repeat(np.cumsum(width) - width, width)
                stop = np.append(start[1:], 0)
                stop[np.cumsum(width) - 1] = shift + length
                doc = np.repeat(np.arange(len(texts)), width)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(doc)), pa.array(number.astype(np.int32)), pa.array(start - shift[doc]), pa.array(stop - start), pa.array(tokens.astype(np.int64))],
                    names=["doc_id", "section", "start", "n_chars", "n_tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, section int, start long, n_chars long, n_tokens long")
