"""Counting a document's tokens by byte-pair merging, without producing the tokens.

The vocabulary of a SentencePiece byte-pair model ranks its pieces. A text starts as a
linked list of characters, a heap holds the adjacent pairs that form a piece, and the
pair of lowest rank is merged until none is left; the count is the initial symbols less
the merges. A character outside the vocabulary counts as its UTF-8 bytes.

No piece spans certain character pairs, such as a letter followed by a space, so no
merge ever crosses them. Texts are cut there, and each worker keeps the counts of the
words it has seen, so frequent words are merged once.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm.storage import read
from crankset.llm.words import numbered_words, plain, portions

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"
# Counts a worker keeps; when there are more, it starts afresh.
CACHE_ENTRIES = 400_000


class PieceCounter(dict):
    """Token counts by word, filled as words are asked for."""

    def __init__(self, model_path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        # The library merges the highest score first; a rank is its opposite.
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in pieces}
        self.inside = {pair for piece in self.ranks for pair in zip(piece, piece[1:], strict=False)}
        # A text is cut before spaces that follow something else, and around line ends.
        if any(x != SPACE and y == SPACE for x, y in self.inside) or any("\n" in pair for pair in self.inside):
            raise ValueError("a piece of this model holds a space mark after a letter, or a line end")
        self.cuts = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def __missing__(self, word: str) -> int:
        """``word`` follows a space, or a line end if that is its first character, or
        begins the text if that is a carriage return."""
        found = self[word] = 1 + self.span(word[1:]) if word[0:1] == "\n" else self.span(SPACE + word.removeprefix("\r"))
        return found

    def span(self, span: str) -> int:
        """Tokens of a span between cuts; its last character may stand alone."""
        if len(span) > 2 and (span[-2], span[-1]) not in self.inside:
            body = span[:-1]
            return (self[body[1:]] if body[0] == SPACE else self.span(body)) + merged_count(span[-1], self.ranks)
        return merged_count(span, self.ranks) if span else 0

    def count(self, text: str | None) -> int:
        """Tokens of one whole text, without begin and end tokens."""
        return sum(merged_count(s, self.ranks) for s in self.cuts.findall(SPACE + text.replace(" ", SPACE))) if text else 0

    def count_all(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; the words of plain texts are counted once each."""
        if len(self) > CACHE_ENTRIES:
            self.clear()
        counts = np.zeros(len(texts), dtype=np.int64)
        easy = np.array([plain(t) and SPACE not in t for t in texts], dtype=bool)
        for i in np.flatnonzero(~easy):
            counts[i] = self.count(texts[i])
        if easy.any():
            words = numbered_words([texts[i] for i in np.flatnonzero(easy)])
            each = np.fromiter(map(self.__getitem__, words.distinct), dtype=np.int64, count=len(words.distinct))
            counts[easy] = np.add.reduceat(each[words.numbers], words.starts[:-1])
        return counts


def merged_count(span: str, ranks: dict[str, float]) -> int:
    """Initial symbols less merges of ``span`` under ``ranks``; equal ranks merge leftmost first."""
    n = len(span)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    symbols: list[str | None] = list(span)
    pairs = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := span[i : i + 2]) in ranks]
    heapq.heapify(pairs)
    merges = 0
    while pairs:
        _, i, pair = heapq.heappop(pairs)
        j = right[i]
        if symbols[i] is None or j >= n or symbols[i] + symbols[j] != pair:
            continue
        symbols[i], symbols[j] = pair, None
        right[i] = after = right[j]
        merges += 1
        if after < n:
            left[after] = i
            if (longer := pair + symbols[after]) in ranks:
                heapq.heappush(pairs, (ranks[longer], i, longer))
        if (before := left[i]) >= 0 and (longer := symbols[before] + pair) in ranks:
            heapq.heappush(pairs, (ranks[longer], before, longer))
    unknown = sum(len(s.encode()) - 1 for s in symbols if s is not None and s not in ranks)
    return n - merges + unknown


@cache
def _counter(model_path: str) -> PieceCounter:
    return PieceCounter(model_path)


def with_token_count(docs: DataFrame, text_col: str, name: str, model_path: str) -> DataFrame:
    """``docs`` with the column ``name``: the tokens of the whole text, 0 for null and empty.

    ``model_path`` is a SentencePiece byte-pair model that every executor can open.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(model_path)
        for texts in batches:
            yield pa.array(np.concatenate([np.empty(0, dtype=np.int64), *map(counter.count_all, portions(texts))]))

    return docs.withColumn(name, count(F.col(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every text of ``documents``, and whether it is over the limit."""
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    counted = with_token_count(docs, "text", "n_tokens", model_path)
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
