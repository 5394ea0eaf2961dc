"""Manifests against plain code that hashes whole lists, on made-up documents."""

import zlib
from hashlib import sha256

import pytest

from crankset.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, tree string"


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))


def _tree(nodes):
    """The top of a list of nodes and, per node, the runs around its ancestors."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash(last[i : i + 8]) for i in range(0, len(last), 8)])
    paths = []
    for i in range(len(nodes)):
        path = []
        for level in levels[:-1]:
            run = level[i // 8 * 8 : i // 8 * 8 + 8]
            path.append((run[: i % 8], run[i % 8 + 1 :]))
            i //= 8
        paths.append(path)
    return levels[-1][0], paths


def expected(docs):
    by_lang = {}
    for doc_id, text, lang, source, n_chars in docs:
        by_lang.setdefault(lang, []).append((doc_id, text, lang, source, n_chars))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([_leaf(*d) for d in sorted(by_lang[lang])]) for lang in langs}
    root, top_paths = _tree([trees[lang][0] for lang in langs])
    found = {}
    for lang, above in zip(langs, top_paths, strict=True):
        subroot, paths = trees[lang]
        for doc, path in zip(sorted(by_lang[lang]), paths, strict=True):
            presented = doc
            if zlib.crc32(str(doc[0]).encode()) % 3 == 0 and doc[1] is not None:
                presented = (doc[0], "".join(c.lower() if "A" <= c <= "Z" else c for c in doc[1]), *doc[2:])
            node = _leaf(*presented)
            for before, after in path + above:
                node = _hash([*before, node, *after])
            siblings = _hash(s for before, after in path + above for s in before + after)
            found[doc[0]] = (_leaf(*doc), subroot, root, siblings, node, node == root)
    return found


DOCS = [(i, f"Text Ä {i}" if i % 5 else None, "en", f"s{i % 3}" if i % 7 else None, i) for i in range(600)]
DOCS += [(1000 + i, "ABC", None, "s", None) for i in range(9)] + [(2000, "", "é", "s", 0)] + [(3000 + i, "x É", "zz", "s", 3) for i in range(64)]


@pytest.mark.parametrize("docs", [DOCS, DOCS[:1], DOCS[:8], DOCS[:65], []], ids=len)
def test_every_document_has_its_proof(spark, tmp_path, docs):
    spark.createDataFrame([(*d[:2], *d[2:], "own", "own") for d in docs], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.audited_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == (expected(docs) if docs else {})


def test_repeated_and_missing_keys_are_leaves_of_their_own(spark):
    rows = [("a", 1, "d1"), ("a", 1, "d0"), ("a", 1, "d1"), ("a", None, "d2"), (None, None, "d3")]
    built = manifest.build_manifest(spark.createDataFrame(rows, "group string, key bigint, digest string"))
    found = manifest.proofs(built).collect()
    assert built.root == _hash(["d3", _hash(["d2", "d0", "d1", "d1"])])
    assert sorted((r.key or 0, r.digest) for r in found) == [(0, "d2"), (0, "d3"), (1, "d0"), (1, "d1"), (1, "d1")]
