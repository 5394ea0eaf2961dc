"""Token-id shards with a minimal perfect hash index from document keys to offsets.

Documents are encoded and laid out in ascending key order. A shard is one row of a
Parquet table: the token ids of consecutive documents as little-endian unsigned 32-bit
integers, each document closed by an end id, and an index. Parquet's committed writes
make a shard complete or absent when an executor is lost, on any store Spark writes to.

The index is a minimal perfect hash: keys are hashed into a bit array, keys alone on
their bit keep it, the others go on to the next, smaller array. A key's slot is the number
of bits set before its own, which is known from a stored running count and one 64-bit word,
so a lookup takes the same time in a shard of any size. The slot holds a fingerprint of the key, which exposes keys
that are not in the shard, and the place of its document. Keys are stored beside the
index, so that a shard can also be listed.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache, reduce
from itertools import chain
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankset.llm.storage import read
from crankset.llm.words import numbered_words, plain, portions
from crankset.session import new_output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
# A shard is closed when it holds this many ids.
SHARD_IDS = 1 << 20
# Characters of a text that decide, among documents of one key, which task encodes it.
SPREAD_CHARS = 64
# Bytes of text encoded at a time; the memory of a worker grows with them.
PORTION_BYTES = 1 << 22
SHARD_SCHEMA = (
    "shard bigint, first_key bigint, last_key bigint, n_ids bigint, keys array<bigint>, starts binary, "
    "payload binary, levels array<binary>, ranks array<binary>, fingerprints binary, places binary"
)
SHARD_FIELDS = pa.schema(
    [(c, pa.int64()) for c in ("shard", "first_key", "last_key", "n_ids")]
    + [("keys", pa.list_(pa.int64())), ("starts", pa.binary()), ("payload", pa.binary()), ("levels", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))]
    + [(c, pa.binary()) for c in ("fingerprints", "places")]
)
NULL_KEY = np.uint64(0x9E3779B97F4A7C15)


# ---------------------------------------------------------------- encoding


class TextEncoder:
    """Token ids of many texts as bytes, each different word encoded once.

    A byte-level tokenizer splits a text by a pattern before it merges anything. The
    pattern always splits before a single space and around a single line end, so the ids of
    the words in turn are those of the text, and words from many texts can be encoded as
    one. Texts with other white space, control characters or special tokens go to the
    tokenizer whole.
    """

    # Words that are encoded as one text, and words whose ids a worker keeps.
    JOINED = 4_000
    KEPT = 500_000

    def __init__(self, tokenizer_path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added)) or "(?!)")
        # The tokenizer spells a space as Ġ and a line end as Ċ.
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.begins_word[[i for token, i in vocabulary.items() if token[0] == "\u0120" or token == "\u010a"]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_list(pa.uint32()))

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word_ids(self, words: list[str]) -> pa.LargeListArray:
        """The ids of each word. It follows a space, or a line end if that is its first
        character, or begins a text if that is a carriage return."""
        # A text's first word is encoded behind a line end, whose id is then dropped.
        spelled = [w if w[:1] == "\n" else "\n" + w[1:] if w[:1] == "\r" else " " + w for w in words]
        joined = ("".join(spelled[i : i + self.JOINED]) for i in range(0, len(spelled), self.JOINED))
        # One at a time, as the tokenizer's own results are far larger than the ids.
        ids = np.concatenate([np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32) for text in joined])
        starts = np.flatnonzero(self.begins_word[ids])
        if len(starts) != len(words):
            raise ValueError("this tokenizer does not split texts before every space and around line ends")
        dropped = np.array([w[:1] == "\r" for w in words], dtype=bool)
        lengths = np.diff(np.append(starts, len(ids))) - dropped
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.delete(ids, starts[dropped])))

    def ids_of(self, words: list[str]) -> pa.LargeListArray:
        """The ids of different words, most of which are known from earlier texts."""
        asked = pa.array(words, pa.large_string())
        # One search of the known words tells both which words are new and where the others are.
        places = pc.index_in(asked, value_set=self.known).to_numpy(zero_copy_only=False)
        new = np.isnan(places)
        if len(self.known) + new.sum() > self.KEPT:
            self._forget()
            new[:] = True
        if new.any():
            places[new] = len(self.known) + np.arange(new.sum())
            learnt = asked.filter(pa.array(new))
            self.known = pa.concat_arrays([self.known, learnt])
            self.ids = pa.concat_arrays([self.ids, self.word_ids(learnt.to_pylist())])
        return self.ids.take(pa.array(places.astype(np.int64)))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        easy = [i for i, t in enumerate(texts) if plain(t) and "\n " not in t and t[-1] not in " \n" and not self.special.search(t)]
        found: list[bytes | None] = [None] * len(texts)
        if easy:
            words = numbered_words([texts[i] for i in easy])
            dealt = self.ids_of(words.distinct).take(pa.array(words.numbers))
            text_ends = 4 * np.asarray(dealt.offsets)[words.starts]
            payload = memoryview(dealt.flatten().to_numpy()).cast("B")
            for i, start, end in zip(easy, text_ends.tolist(), text_ends[1:].tolist(), strict=False):
                found[i] = bytes(payload[start:end])
        return [self.whole(t) if ids is None and t else ids or b"" for t, ids in zip(texts, found, strict=True)]


@cache
def _encoder(tokenizer_path: str) -> TextEncoder:
    return TextEncoder(tokenizer_path)


# ---------------------------------------------------------------- minimal perfect hash


def _mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """64 well-mixed bits per key, different for each salt."""
    x = keys ^ np.uint64((salt * 0xD6E8FEB86659FD93) & (2**64 - 1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray) -> tuple[list[bytes], list[bytes], np.ndarray]:
    """A minimal perfect hash over distinct unsigned 64-bit keys, and each key's slot.

    It consists of bit arrays and, for each 64-bit word of them, the number of bits set before it.
    """
    levels: list[bytes] = []
    ranks: list[bytes] = []
    slots, waiting, used = np.empty(len(keys), dtype=np.int64), np.arange(len(keys)), 0
    while len(waiting):
        size = (2 * len(waiting) + 63) // 64 * 64
        at = (_mixed(keys[waiting], len(levels) + 1) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        settled = alone[at]
        before = used + np.cumsum(alone) - alone
        slots[waiting[settled]] = before[at[settled]]
        used += int(alone.sum())
        levels.append(np.packbits(alone, bitorder="little").tobytes())
        ranks.append(before[::64].astype("<u4").tobytes())
        waiting = waiting[~settled]
    return levels, ranks, slots


def find_slots(levels: list[bytes], ranks: list[bytes], keys: np.ndarray) -> np.ndarray:
    """The slot of each key; a key outside the index gets any slot, or -1."""
    slots, waiting = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
    for k, (level, rank) in enumerate(zip(levels, ranks, strict=True)):
        words = np.frombuffer(level, dtype="<u8")
        word, bit = np.divmod(_mixed(keys[waiting], k + 1) % np.uint64(64 * len(words)), np.uint64(64))
        own, found = np.uint64(1) << bit, words[word]
        hit = (found & own) > 0
        before = np.frombuffer(rank, dtype="<u4")[word] + np.bitwise_count(found & (own - np.uint64(1)))
        slots[waiting[hit]] = before[hit]
        waiting = waiting[~hit]
    return slots


def _as_unsigned(keys: list[int | None]) -> np.ndarray:
    return np.array([NULL_KEY if k is None else np.uint64(int(k) & (2**64 - 1)) for k in keys], dtype=np.uint64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 0) >> np.uint64(32)).astype("<u4")


# ---------------------------------------------------------------- writing


def _shard(shard: int, keys: list[int | None], parts: list[bytes]) -> dict:
    """One shard row. Repeated keys stand side by side; the index names the first of them."""
    starts = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype("<u4")
    hashed = _as_unsigned(keys)
    first = np.flatnonzero(np.concatenate([[True], hashed[1:] != hashed[:-1]]))
    levels, ranks, slots = build_index(hashed[first])
    places, prints = np.empty(len(first), dtype="<u4"), np.empty(len(first), dtype="<u4")
    places[slots], prints[slots] = first, _fingerprints(hashed[first])
    known = [k for k in keys if k is not None] or [None]
    return {
        "shard": shard, "first_key": known[0], "last_key": known[-1], "n_ids": int(starts[-1]), "keys": keys, "starts": starts.tobytes(),
        "payload": b"".join(parts), "levels": levels, "ranks": ranks, "fingerprints": prints.tobytes(), "places": places.tobytes(),
    }


def write_shards(
    docs: DataFrame, path: str, tokenizer_path: str, key_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID, shard_ids: int = SHARD_IDS
) -> None:
    """Encode ``docs`` and write their shards to the new folder ``path``, in ascending key order.

    Keys are integers. Null keys come first and are indexed under a value of their own;
    repeated keys are all written, ordered by text. Null and empty texts are the end id
    alone. A text longer than a shard makes a shard of its own. An empty table writes no
    shards. ``tokenizer_path`` must be readable by every executor.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, parts, size = _encoder(tokenizer_path), [], [], 0
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for key, ids in zip(batch["key"].to_pylist(), chain.from_iterable(map(encoder.encode_all, portions(batch["text"], PORTION_BYTES))), strict=True):
                keys.append(key)
                parts.append(ids + end)
                size += len(parts[-1]) // 4
                if size >= shard_ids:
                    yield pa.RecordBatch.from_pylist([_shard(shard, keys, parts)], schema=SHARD_FIELDS)
                    keys, parts, size, shard = [], [], 0, shard + 1
            # Workers live on after their task, so what a batch took is given back.
            pa.default_memory_pool().release_unused()
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(shard, keys, parts)], schema=SHARD_FIELDS)

    rows = docs.select(F.col(key_col).cast("bigint").alias("key"), F.col(text_col).alias("text"))
    # A repeated or null key may hold many documents: their texts' beginnings deal them over
    # several tasks, in an order that agrees with that of the whole texts.
    ordered = rows.repartitionByRange(F.col("key"), F.substring("text", 1, SPREAD_CHARS)).sortWithinPartitions("key", "text")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


# ---------------------------------------------------------------- reading


def _found(shard: dict[str, pa.Scalar], wanted: list[int | None]) -> Iterator[tuple[int | None, int, bytes]]:
    """Key, start in the shard and ids of every document with one of the distinct ``wanted`` keys.

    Only the ids of these documents are copied out of the shard.
    """
    hashed, keys, payload = _as_unsigned(wanted), shard["keys"].values, shard["payload"].as_buffer()
    slots = find_slots(shard["levels"].as_py(), shard["ranks"].as_py(), hashed)
    prints, places, starts = (np.frombuffer(shard[c].as_buffer(), dtype="<u4") for c in ("fingerprints", "places", "starts"))
    known = slots >= 0
    known[known] = prints[slots[known]] == _fingerprints(hashed[known])
    for i in np.flatnonzero(known):
        place = int(places[slots[i]])
        while place < len(keys) and keys[place].as_py() == wanted[i]:
            start, end = int(starts[place]), int(starts[place + 1])
            yield wanted[i], start, payload[4 * start : 4 * end].to_pybytes()
            place += 1


def read_documents(spark: SparkSession, path: str, keys: list[int] | None = None, ids_as: Column | None = None) -> DataFrame:
    """Documents of the shards under ``path``: ``key``, ``start``, ``n_ids`` and ``ids``.

    ``start`` is the number of ids of all documents before it. With ``keys``, a list short
    enough for a filter, only shards that can hold them are opened and their index finds
    each document in constant time, null keys left out; otherwise all documents are listed. Only the shards'
    sizes are brought into one order for the starts, one narrow row per shard. ``ids_as``
    is an expression over ``ids`` to return in their place, such as a checksum; the ids
    themselves are then never shuffled.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    if keys is not None:
        held = (F.lit(k).between(F.col("first_key"), F.col("last_key")) for k in keys)
        chosen = shards.where(reduce(or_, held, F.lit(False)))
    else:
        chosen = shards

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = {name: batch[name][i] for name in batch.schema.names}
                found = list(_found(shard, list(dict.fromkeys(shard["keys"].as_py() if keys is None else keys))))
                columns = [[x[0] for x in found], [shard["shard"].as_py()] * len(found), [x[1] for x in found], [x[2] for x in found]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["key", "shard", "offset", "ids"])

    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = shards.select("shard", before.alias("before"))
    listed = chosen.mapInArrow(documents, "key bigint, shard bigint, offset bigint, ids binary")
    listed = listed.select("key", "shard", "offset", F.floor(F.octet_length("ids") / 4).alias("n_ids"), (F.col("ids") if ids_as is None else ids_as).alias("ids"))
    return listed.join(starts, "shard").select("key", (F.col("before") + F.col("offset")).alias("start"), "n_ids", "ids")


def encoded_documents(docs: DataFrame, tokenizer_path: str, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the shards of ``docs`` to the shared folder and describe each document as read back."""
    path = new_output_dir(docs.sparkSession, "token-shards")
    write_shards(docs, path, tokenizer_path, key_col, text_col)
    found = read_documents(docs.sparkSession, path, ids_as=F.crc32("ids"))
    return found.select(F.col("key").alias(key_col), "start", F.col("n_ids").alias("n_tokens"), F.col("ids").alias("ids_crc32"))


def document_token_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every row of ``documents`` in its token-id shards."""
    tokenizer_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encoded_documents(read(spark, data_dir, "documents"), tokenizer_path)
