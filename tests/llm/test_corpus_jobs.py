"""The corpus jobs as they run on a data folder, each against a plain version of its result."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash

from crankset.llm import decontamination, metric_search, mixing, page_text, personal_data, quality, simhash, token_counts, token_shards, url_filters

# Every text, address and number below is made up for these tests, personal data included.
VOCABULARY = "river stone Market Ünder lamp seven quiet engine 42 north paper violet copper window harbour small café train yellow field".split()
DATA = "mail ann.lee@mail.example.com or x@y, call +1 (212) 555-0143 or +12 34, host 10.0.0.255, 1.2.3.400, card 4465-7583 8288 9437, 4465758382889438"
ODD = [None, "", " \n\t ", "word", "Two words", "<s>special</s> <|endoftext|>", "\u3000wide\u00a0space é ﬁ", "a  b\r\n\nc", "x" * 4000, "lorem ipsum " * 6000]


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def items():
    rng = np.random.default_rng(7)
    long = [(f"b{i}", " ".join(rng.choice(VOCABULARY, 14))) for i in range(6)]
    return [*long, ("b1", long[1][1]), ("b10", "Short item here"), ("b11", None), ("b12", " ?! ")]


@pytest.fixture(scope="module")
def docs(items):
    """(doc_id, text, lang, source): random prose, near copies, benchmark passages, personal data, odd texts."""
    rng = np.random.default_rng(5)
    prose = [" ".join(rng.choice(VOCABULARY, n)) for n in rng.integers(3, 400, 120)]
    prose += [t + " end" for t in prose[:40]] + [prose[50].upper()] * 5
    prose += [f"{prose[i]}, {items[i % 6][1].title()}! {prose[i + 1]}" for i in range(20)] + ["a short ITEM here, " + items[2][1][:50]]
    prose += [f"{DATA} {prose[i]}" for i in range(20)]
    rows = [(3 * i, t, "en", ("web", "books", None, "hot")[min(3, i % 9)]) for i, t in enumerate([*ODD, *prose])]
    return rows + rows[20:23]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, docs, items):
    folder = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": ([(i, t, lang, s, len(t or ""), 0, "own") for i, t, lang, s in docs], "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, row string"),
        "benchmark": (items, "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _by_row(found, *columns):
    return collections.Counter(tuple(r[c] for c in columns) for r in found.collect())


def test_near_duplicate_groups(spark, data_dir, docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t, *_ in docs]
    group = [i for i, *_ in docs]
    close = [[j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2] for p in prints]
    while (lower := [min(group[j] for j in near) for near in close]) != group:
        group = lower
    expected = collections.Counter((d[0], f"{p:016x}", g) for d, p, g in zip(docs, prints, group, strict=True))
    assert _by_row(simhash.near_duplicate_groups(spark, data_dir), "doc_id", "fingerprint", "component_id") == expected
    assert len(set(group)) < len({d[0] for d in docs}) - 10


def test_contaminated_documents(spark, data_dir, docs, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    windows = collections.defaultdict(set)
    for item, text in items:
        of_item = words(text)
        for i in range(max(1, len(of_item) - 9) if of_item else 0):
            windows[tuple(of_item[i : i + 10])].add(item)
    expected = collections.Counter()
    for doc_id, text, *_ in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if of := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= of
        expected[doc_id, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)] += 1
    assert _by_row(decontamination.contaminated_documents(spark, data_dir), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    assert sum(n for row, n in expected.items() if row[-1]) > 20


def test_documents_with_personal_data(spark, data_dir, docs):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(text):
        return re.sub("[^0-9]", "", text)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    expected, listed = collections.Counter(), {}
    for doc_id, text, *_ in docs:
        spans = sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(kinds.values()) for m in re.finditer(pattern, text or "") if valid(m[0]))
        listed[doc_id] = [f"{list(kinds)[k]}:{start}:{end}" for start, k, end in spans]
        expected[doc_id, *(sum(s[1] == k for s in spans) for k in range(4)), hashlib.sha256(",".join(listed[doc_id]).encode()).hexdigest()] += 1
    found = personal_data.documents_with_personal_data(spark, data_dir).cache()
    assert _by_row(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected
    assert all(set(listed[r.doc_id]) <= set(r.spans.split(",")) for r in found.collect())
    assert max(map(len, listed.values())) == 4


def test_source_mix(spark, data_dir, docs):
    sizes, of_source = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, *_ in docs], collections.Counter()
    for (*_, source), size in zip(docs, sizes, strict=True):
        of_source[source] += size
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(of_source, key=lambda s: (s is None, s or "")))}
    target, left = {}, 1.5 * sum(sizes)
    while True:
        free = sum(w for s, w in weights.items() if s not in target)
        full = [s for s, w in weights.items() if s not in target and left * w / free > 2 * of_source[s]]
        if not full:
            break
        target |= {s: 2.0 * of_source[s] for s in full}
        left = 1.5 * sum(sizes) - sum(target.values())
    target = {s: target.get(s, left * w / free) for s, w in weights.items()}
    rows, taken = mixing.source_mix(spark, data_dir).collect(), collections.Counter()
    source_of = {d[0]: d[-1] for d in docs}
    assert collections.Counter((r.doc_id, r.size) for r in rows) == collections.Counter((d[0], n) for d, n in zip(docs, sizes, strict=True))
    for r in rows:
        source = source_of[r.doc_id]
        assert r.source_size == of_source[source] and r.target == pytest.approx(target[source]) and r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= max(20, 0.02 * target[s]) for s in target)
    assert sorted(map(tuple, mixing.source_mix(spark, data_dir).collect())) == sorted(map(tuple, rows))


def test_document_token_counts(spark, data_dir, docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    counts = [(d[0], len((d[1] or "").encode()), len(library.encode(d[1] or ""))) for d in docs]
    found = _by_row(token_counts.document_token_counts(spark, data_dir), "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert found == collections.Counter((*c, c[2] > 4096) for c in counts) and any(c[2] > 4096 for c in counts)


def test_document_token_shards(spark, data_dir, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER_FILE))
    expected, start = [], 0
    for doc_id, text, *_ in sorted(docs, key=lambda d: (d[0], d[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_shards.document_token_shards(spark, data_dir).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == expected


def test_document_quality_never_sees_held_out_labels(spark, tmp_path, docs):
    rows = [(i, t if i % 2 else "BUY NOW!!! CLICK $$$ " * (2 + i % 40), i % 2) for i, (_, t, *_) in enumerate(docs[10:190])]
    held = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i, *_ in rows}
    scores = []
    for flipped in (False, True):
        folder = f"{tmp_path}/{flipped}"
        spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
        labels = [(i, 1 - q if flipped and held[i] else q, 0) for i, _, q in rows]
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        scores.append({r.doc_id: r for r in quality.document_quality(spark, folder).collect()})
    first, second = scores
    assert len(first) == len(rows) + 2 and all(first[i].score == pytest.approx(second[i].score) for i in first)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for i, r in first.items())
    assert np.mean([first[i].predicted == q for i, _, q in rows if held[i]]) > 0.9


def test_nearest_vectors(spark, tmp_path):
    x = np.random.default_rng(4).standard_normal((400, 8)).astype(np.float32)
    x[50:90] = x[60]
    odd = [(1000, None), (1020, [float("nan")] * 8), (1040, [None] * 8)]
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(64 * x.astype(float)).astype(int)
    expected = set()
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort([np.arange(400), -scores]) if i != q][:20]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(_by_row(metric_search.nearest_vectors(spark, str(tmp_path)), "query_id", "rank", "vec_id", "score")) == expected


def test_judged_and_extracted_pages(spark, data_dir, tmp_path, docs):
    urls = [None, "", "no scheme/net/", "http://net", "http://a.net/", "ftp://x.Example.NET/en/a?b#c", "http://example.net/fr/", "https://w.example.com/de/", "https://example.com/dex", "http://q.org/fr/1", "http://borg/fr/", "x://y://net/"]
    verdicts = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    prose = [" ".join(t.split()) for _, t, *_ in docs[20:40]]
    pages = [(i, urls[i % len(urls)], f"<html><nav>Home</nav><article><h1>Head {i}</h1><p>{t}</p>\n<p>&lt;{i}&gt;</p></article><footer>x</footer></html>") for i, t in enumerate(prose)]
    spark.createDataFrame([*pages, (99, None, None)], "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.read.parquet(f"{data_dir}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    expected = set()
    for page_id, url, _ in [*pages, (99, None, None)]:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (_lower(parts[1]), parts[2]) if parts else ("", "")
        fitting = [r for r in verdicts if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fitting, key=len, default=None)
        expected.add((page_id, host, path, rule, verdicts.get(rule, "allow")))
    assert set(_by_row(url_filters.judged_pages(spark, str(tmp_path)), "page_id", "host", "path", "rule", "verdict")) == expected
    texts = {(i, u, f"Head {i} {t} <{i}>", len(f"Head {i} {t} <{i}>")) for (i, u, _), t in zip(pages, prose, strict=True)} | {(99, None, "", 0)}
    assert set(_by_row(page_text.extracted_pages(spark, str(tmp_path)), "page_id", "url", "text", "n_chars")) == texts
