"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

Cuts are found in the UTF-8 bytes of a text. To state them in characters, only
the characters of several bytes are indexed; all text between them needs no more
than a subtraction.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Tags:
    """Marks put before the three parts of a rearranged text."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __iter__(self):
        return iter((self.prefix, self.suffix, self.middle))


class CharIndex:
    """Turns places in UTF-8 bytes into places in characters, and back.

    It records where the characters of several bytes start, and how many bytes
    beyond one each all of them up to there take.
    """

    def __init__(self, data: bytes):
        raw = np.frombuffer(data, np.uint8)
        self.byte_places = np.flatnonzero(raw >= 0xC0)
        first = raw[self.byte_places]
        extra = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])
        self.char_places = self.byte_places - self.excess[:-1]

    def chars(self, byte: int) -> int:
        """Characters before this byte, which starts a character or ends the text."""
        return int(byte - self.excess[np.searchsorted(self.byte_places, byte)])

    def bytes(self, char: int) -> int:
        """The byte at which this character starts."""
        return int(char + self.excess[np.searchsorted(self.char_places, char)])


def word_ends(data: bytes) -> np.ndarray:
    """Bytes at which the words of a text end, each with the white space before it.

    White space is ASCII. What follows the last word counts as one more.
    """
    raw = np.frombuffer(data, np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(raw)) if len(raw) else ends


def rearrange(data: bytes, form: str, draws: tuple[int, int], unit: str, tags: Tags) -> tuple:
    """Units of a text, characters of its prefix and middle, and the rearranged text.

    The last three are None for a plain text.
    """
    if unit == "word":
        ends = word_ends(data)
        units = len(ends)
    else:
        places = CharIndex(data)
        units = places.chars(len(data))
    if form == "plain":
        return units, None, None, None
    first, second = sorted(int(d) % (units + 1) for d in draws)
    if unit == "word":
        places = CharIndex(data)
        begin, end = (int(ends[cut - 1]) if cut else 0 for cut in (first, second))
    else:
        begin, end = places.bytes(first), places.bytes(second)
    prefix, middle, suffix = data[:begin], data[begin:end], data[end:]
    p, s, m = (tag.encode() for tag in tags)
    moved = (s + suffix + p + prefix if form == "spm" else p + prefix + s + suffix) + m + middle
    before = places.chars(begin)
    return units, before, places.chars(end) - before, moved


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80,
                   unit: str = "word", tags: Tags = Tags()) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these with
    the suffix before the prefix (``spm``), the others in the order prefix, suffix,
    middle (``psm``). All choices follow from a hash of ``seed`` and ``doc_id``, so a
    rerun, or another row order, gives the same texts. Cuts fall between words or,
    with ``unit="character"``, anywhere; ``n`` counts these units.

    A text stays ``plain`` if it is null (as an empty one), empty or holds a tag.
    Rows with a null id share one hash; repeated rows give the same text each time.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unknown unit {unit!r}")
    marks = list(tags)
    if any(tag[:1] in other[1:] for tag in marks for other in marks) or len({*marks, ""}) < 4:
        raise ValueError("tags must differ, and start with a character found nowhere else in them")
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digits, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col("text"), F.lit(""))
    tagged = F.lit(False)
    for tag in marks:
        tagged = tagged | F.contains(text, F.lit(tag))
    form = (F.when((text == "") | tagged | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm"))

    @F.pandas_udf("n long, prefix_chars long, middle_chars long, output binary")
    def rearranged(data: pd.Series, forms: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        rows = [rearrange(*row[:2], row[2:], unit, tags) for row in zip(data, forms, one, two)]
        out = pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return (docs.select("doc_id", text.alias("text"), form.alias("form"), draw[0].alias("one"),
                        draw[1].alias("two"))
            .withColumn("made", rearranged(F.col("text").cast("binary"), "form", "one", "two"))
            .select("doc_id", "made.n", "form", "made.prefix_chars", "made.middle_chars",
                    F.coalesce(F.col("made.output").cast("string"), "text").alias("output")))


def restore(output: Column, form: Column, tags: Tags = Tags()) -> Column:
    """The original text, from what ``fill_in_middle`` made of it and its form."""
    part = F.split(output, "|".join(re.escape(tag) for tag in tags), -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(output))
