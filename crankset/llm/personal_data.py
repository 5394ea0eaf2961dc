"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

Four patterns find emails, IP addresses, card numbers and phone numbers; a match that
fails its check is dropped. Patterns miss data that runs into its surroundings, such as a
card number right after a phone number. The random field labels single tokens instead: it
weighs a token's shape, lets neighbouring tokens inform each other, and links repeated
tokens of a document over any distance, so that all mentions of one number tend to get
one label. Labels are inferred by loopy message passing over these links, and spans that
the field is sure of are added to those of the patterns.

The field is trained on the patterns' own matches in a bounded sample of documents.
Tokens without a digit or ``@`` cannot be labelled, so only the others take part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm.storage import read

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
# Documents that the field is trained on, chosen by a hash of the text.
TRAINING_DOCUMENTS = 4000
SURE = 0.95
ROUNDS = 10

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]")
TOKEN = re.compile(r"[^\s0-9@]*+[0-9@]\S*")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Emails from left to right, found from their ``@``, so that long words cost no more."""
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > end and LOCAL_PART.match(text[start - 1]):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, (end := found.end())
        at = max(at + 1, end)


def pattern_spans(text: str | None) -> list[Span]:
    """``(start, kind, end)`` of every pattern match that passes its check, in order."""
    if not text:
        return []
    spans = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(part[-9:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := NO_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


# ---------------------------------------------------------------- tokens and their links


@dataclass(frozen=True)
class Tokens:
    """The tokens of a document that may be personal data, with features and links.

    ``chain`` links tokens that follow each other directly; ``skip`` links each token to
    the last one before it with the same letters and digits.
    """

    starts: list[int]
    ends: list[int]
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


N_FEATURES = 33


def _features(token: str) -> np.ndarray:
    """What a token looks like, without its neighbours."""
    x = np.zeros(N_FEATURES)
    digits = NO_DIGIT.sub("", token)
    parts = token.split(".")
    x[min(len(digits), 20)] = 1
    x[21] = "@" in token[1:-1]
    x[22] = "@" in token and "." in token.rpartition("@")[2].strip(".")
    x[23] = len(parts) == 4 and all(p.isdigit() and int(p[-9:]) <= 255 for p in parts)
    x[24] = 14 <= len(digits) <= 19 and luhn(digits)
    x[25] = token.startswith("+")
    x[26] = token.startswith("(") and token.endswith(")")
    x[27] = "-" in token
    x[28] = any(c.isalpha() for c in token)
    x[29] = len(digits) == len(token)
    x[30] = token.count(".") >= 2
    x[31] = not token[0].isalnum() and token[0] not in "+("
    x[32] = 1
    return x


def tokens_of(text: str | None) -> Tokens:
    """The whole text's tokens; marks that end a sentence are not part of a token."""
    found = [(m.start(), m.start() + len(body), body) for m in TOKEN.finditer(text or "") if (body := m[0].rstrip(".,;:!?\"'"))]
    chain, skip, last = [], [], {}
    for i, (start, _, body) in enumerate(found):
        if i and 0 < start - found[i - 1][1] <= 2 and text[found[i - 1][1] : start].isspace():
            chain.append((i - 1, i))
        key = "".join(filter(str.isalnum, body)).lower()
        if key in last:
            skip.append((last[key], i))
        last[key] = i
    features = np.array([_features(body) for _, _, body in found]).reshape(-1, N_FEATURES)
    links = (np.array(x, dtype=np.int64).reshape(-1, 2) for x in (chain, skip))
    return Tokens([f[0] for f in found], [f[1] for f in found], features, *links)


# ---------------------------------------------------------------- the random field


@dataclass(frozen=True)
class SkipChainField:
    """Log potentials: of a label by feature, and of two labels over a chain or skip link."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Label probabilities per token, by loopy belief propagation."""
        own = tokens.features @ self.unary
        links = np.concatenate([tokens.chain, tokens.skip])
        if len(links):
            potential = np.concatenate([np.repeat(self.chain[None], len(tokens.chain), 0), np.repeat(self.skip[None], len(tokens.skip), 0)])
            # A message each way over every link; the way back has the transposed potential.
            source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
            potential = np.exp(np.concatenate([potential, potential.transpose(0, 2, 1)]))
            back = np.roll(np.arange(len(source)), len(links))
            messages = np.zeros((len(source), len(LABELS)))
            for _ in range(ROUNDS):
                belief = own.copy()
                np.add.at(belief, target, messages)
                sent = belief[source] - messages[back]
                sent = np.exp(sent - sent.max(axis=1, keepdims=True))
                new = np.log(np.einsum("li,lij->lj", sent, potential))
                messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
            own = own.copy()
            np.add.at(own, target, messages)
        shifted = np.exp(own - own.max(axis=1, keepdims=True))
        return shifted / shifted.sum(axis=1, keepdims=True)


def _weak_labels(text: str, tokens: Tokens) -> np.ndarray:
    """Per token the kind of the pattern match that covers it."""
    labels = np.zeros(len(tokens.starts), dtype=np.int64)
    for start, kind, end in pattern_spans(text):
        for i, (a, b) in enumerate(zip(tokens.starts, tokens.ends, strict=True)):
            if a < end and b > start:
                labels[i] = kind + 1
    return labels


def train_field(texts: list[str], steps: int = 300, rate: float = 1.0, decay: float = 1e-4) -> SkipChainField:
    """Maximise the pseudo-likelihood of the patterns' labels: of each token's label given
    its features and the labels of the tokens it is linked to."""
    n = len(LABELS)
    rows, targets = [], []
    for text in texts:
        tokens = tokens_of(text)
        labels = _weak_labels(text, tokens)
        around = np.zeros((len(labels), 3, n))
        np.add.at(around, (tokens.chain[:, 1], 0, labels[tokens.chain[:, 0]]), 1)
        np.add.at(around, (tokens.chain[:, 0], 1, labels[tokens.chain[:, 1]]), 1)
        np.add.at(around, (tokens.skip[:, 1], 2, labels[tokens.skip[:, 0]]), 1)
        np.add.at(around, (tokens.skip[:, 0], 2, labels[tokens.skip[:, 1]]), 1)
        rows.append(np.concatenate([tokens.features, around.reshape(len(labels), -1)], axis=1))
        targets.append(labels)
    x = np.concatenate([np.empty((0, N_FEATURES + 3 * n)), *rows])
    y = np.eye(n)[np.concatenate([np.empty(0, dtype=np.int64), *targets])]
    w = np.zeros((x.shape[1], n))
    w[N_FEATURES - 1, 0] = 1
    speed = np.zeros_like(w)
    for _ in range(steps if len(x) else 0):
        p = np.exp(x @ w - (x @ w).max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (y - p) / len(x) - decay * w
        w += rate * speed
    before, after, same = (w[N_FEATURES + k * n : N_FEATURES + (k + 1) * n] for k in range(3))
    return SkipChainField(w[:N_FEATURES], (before + after.T) / 2, (same + same.T) / 2)


def all_spans(text: str | None, field: SkipChainField, base: list[Span] | None = None) -> list[Span]:
    """The pattern matches of a text and the spans that the field adds between them.

    A token is added if its label is sure and no pattern match touches it; neighbouring
    groups of digits make one card or phone number of at most 19 digits.
    """
    base = pattern_spans(text) if base is None else base
    tokens = tokens_of(text)
    if not tokens.starts:
        return base
    p = field.marginals(tokens)
    linked, added = set(tokens.chain[:, 1].tolist()), []
    covered = np.zeros(len(tokens.starts), dtype=bool)
    for start, _, end in base:
        covered[np.searchsorted(tokens.ends, start, side="right") : np.searchsorted(tokens.starts, end, side="left")] = True
    for i in np.flatnonzero(~covered & (p[:, 1:].max(axis=1) >= SURE)):
        kind = int(p[i, 1:].argmax())
        grouped = added and i in linked and added[-1][1:] == (kind, tokens.ends[i - 1]) and LABELS[kind + 1] in ("card", "phone")
        if grouped and len(NO_DIGIT.sub("", text[added[-1][0] : tokens.ends[i]])) <= 19:
            added[-1] = (added[-1][0], kind, tokens.ends[i])
        else:
            added.append((tokens.starts[i], kind, tokens.ends[i]))
    return sorted(base + added)


def hash_share(size: int, count: int) -> tuple[int, int]:
    """A range of hashes and how many of them pick about ``size`` of ``count`` rows."""
    hashes = max(1_000_000, count)
    return hashes, min(hashes, hashes * size // max(1, count))


def training_texts(docs: DataFrame, text_col: str = "text", size: int = TRAINING_DOCUMENTS) -> list[str]:
    """About ``size`` texts, spread by a hash over all that hold a digit.

    Texts of more than 100,000 characters are left out of training, which bounds its memory.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull() & (F.char_length("text") <= 100_000))
    hashes, picked = hash_share(size, docs.count())
    return [row.text for row in texts.where(F.pmod(F.xxhash64("text"), F.lit(hashes)) < picked).where(F.col("text").rlike("[0-9@]")).select("text").distinct().collect()]


def with_personal_data(docs: DataFrame, field: SkipChainField, text_col: str = "text", name: str = "personal_data") -> DataFrame:
    """``docs`` with the column ``name``: structs of kind, start, end (exclusive, in code
    points) and whether a pattern found it, in order. Null and empty texts have none."""
    kind = "array<struct<kind: string, start: int, end: int, pattern: boolean>>"
    fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))

    def found(text: str | None) -> list[dict]:
        base = pattern_spans(text)
        known = set(base)
        return [{"kind": KINDS[k], "start": start, "end": end, "pattern": (start, k, end) in known} for start, k, end in all_spans(text, field, base)]

    @F.arrow_udf(kind)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([found(t) for t in texts.to_pylist()], type=fields)

    return docs.withColumn(name, find(F.col(text_col)))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every row of ``documents``.

    Counts are of the patterns' matches; ``spans`` also lists what the field adds.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs, train_field(training_texts(docs)))
    found = found.select("doc_id", "personal_data", F.filter("personal_data", lambda s: s["pattern"]).alias("base"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("personal_data").alias("spans"))
