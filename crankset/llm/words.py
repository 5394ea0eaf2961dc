"""A batch of texts as numbered words, so that work is done once per distinct word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class NumberedWords:
    """``distinct`` words, the number of each word in reading order, and where texts begin.

    Text ``i`` has the words ``numbers[starts[i]:starts[i + 1]]``. A word that follows a
    line end begins with it; the first word of a text begins with a carriage return.
    """

    distinct: list[str]
    numbers: np.ndarray
    starts: np.ndarray


def plain(text: str | None) -> bool:
    """Whether single spaces and single line ends are the only white space or control
    characters of a text, and it begins with neither."""
    return bool(text) and text[0] not in " \n" and "  " not in text and "\n\n" not in text and " \n" not in text and text.replace("\n", "").isprintable()


def numbered_words(texts: list[str]) -> NumberedWords:
    """The words of plain texts, cut at spaces and before line ends."""
    marked = pc.replace_substring(pa.array(texts, type=pa.large_string()), "\n", " \n")
    cut = pc.split_pattern(pc.binary_join_element_wise(pa.scalar("\r", pa.large_string()), marked, pa.scalar("", pa.large_string())), " ")
    words = cut.flatten().dictionary_encode()
    return NumberedWords(words.dictionary.to_pylist(), words.indices.to_numpy(), np.asarray(cut.offsets, dtype=np.int64))


def portions(texts: pa.Array, size: int = 1 << 23) -> Iterator[list[str | None]]:
    """``texts`` in order, in lists of about ``size`` bytes, which bounds the memory that
    their words take; a longer text ends its list."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size, prepend=0)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        if end > start:
            yield texts.slice(start, end - start).to_pylist()
