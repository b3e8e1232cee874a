"""Cutting text where no token crosses, so that each distinct piece is encoded once.

A byte-pair tokenizer first splits text into pre-tokens and merges within them
only. The patterns below cut at a subset of those borders, next to white space
or after letters, so the tokens of a text are the tokens of its pieces in order.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Unicode white space; Python's own \s also matches \x1c-\x1f, which tokenizers treat as symbols.
WORDS = re.compile(r"[\S\x1c-\x1f]+")
SPACED_WORDS = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")

# Byte-level tokenizers also cut after letters, so a word is the same piece before any symbol.
LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
LETTERS_APART = re.compile(LETTERS.pattern + r"+(?![^\s\x00-@\[-`{-\x7f])|" + SPACED_WORDS.pattern)
# The characters that stand for bytes in byte-level vocabularies: printable ones for themselves.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a .json file, without truncation or padding, once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_each(path: str, pieces: list[str]) -> list[list[int]]:
    """Token ids of each piece, by the library."""
    encoded = load_tokenizer(path).encode_batch_fast(pieces, add_special_tokens=False)
    return [e.ids for e in encoded]


@lru_cache(maxsize=4)
def load_word_encoder(path: str):
    """The tokenizer's merges alone, for lines of one word each; None if it does more than merge bytes.

    Its own search for word borders and special tokens takes most of the time of a short text.
    """
    from tokenizers import Tokenizer, pre_tokenizers
    whole = load_tokenizer(path)
    cut = whole.pre_tokenizer
    if (whole.normalizer is not None or not isinstance(cut, pre_tokenizers.ByteLevel)
            or cut.add_prefix_space or not cut.use_regex or whole.token_to_id(BYTE_CHARS[10]) is None):
        return None
    merges = Tokenizer(whole.model)
    merges.pre_tokenizer = pre_tokenizers.Split(BYTE_CHARS[10], "isolated")
    return merges


def encode_words(path: str, words: list[str]) -> list[bytes]:
    """Ids of each word as little-endian 32-bit integers; for words that match ``LETTERS`` only."""
    encoder = load_word_encoder(path)
    lines = "\n".join([*words, ""]).encode().decode("latin-1").translate(BYTE_CHARS)
    ids = np.array(encoder.encode_batch_fast([lines], add_special_tokens=False)[0].ids, "<u4")
    ends = (4 * np.flatnonzero(ids == encoder.token_to_id(BYTE_CHARS[10]))).tolist()
    data = ids.tobytes()
    return [data[start:end] for start, end in zip([0, *(e + 4 for e in ends)], ends)]


def piece_frequencies(texts: DataFrame, pattern: re.Pattern = WORDS,
                      flush: int = 400_000) -> DataFrame:
    """``piece, n``: how often each distinct piece occurs in all texts.

    ``texts`` has one string column; null has no pieces. Tasks count up to
    ``flush`` distinct pieces before they pass their counts on.
    """
    schema = pa.schema([("piece", pa.string()), ("n", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(pattern.findall(text.as_py() or ""))
                if len(seen) >= flush:
                    yield pa.record_batch([list(seen), list(seen.values())], schema=schema)
                    seen.clear()
        yield pa.record_batch([list(seen), list(seen.values())], schema=schema)

    return (texts.mapInArrow(count, "piece string, n long")
            .groupBy("piece").agg(F.sum("n").alias("n")))
