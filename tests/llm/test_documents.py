"""Document operators on small tables with nulls, empty and repeated rows, against plain code."""

import collections
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crankset.llm import decontamination, mixing, personal_data, quality, simhash, token_counts, token_shards

# All texts and numbers below are made up for these tests, personal data included.
SENTENCE = "the quick brown fox jumps over the lazy dog near the old river bank at dawn"
DOCS = [
    (1, SENTENCE, "a"), (2, SENTENCE, "a"), (3, SENTENCE.upper() + " ", "b"), (4, None, None), (5, "", "b"), (6, " \n\t", None),
    (7, "one word", "a"), (8, "x" * 5000 + " " + "lorem ipsum " * 3000, "a"), (8, "x" * 5000 + " " + "lorem ipsum " * 3000, "a"), (None, "no id here", "b"),
]
SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    # Columns that share names with the operators' own must not disturb them.
    extra = {c: F.lit("own") for c in ("row", "rank", "score", "draw", "copies", "fingerprint", "words", "key")}
    return spark.createDataFrame(DOCS, SCHEMA).withColumns(extra)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_near_duplicates_are_the_components_of_all_close_pairs(spark, docs, empty):
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    rng = np.random.default_rng(0)
    near = np.concatenate([rng.integers(0, 2**63, 40), [5, 7, 6, 15, 0]]).astype(np.uint64)
    near = np.unique(np.concatenate([near, near[:30] ^ np.uint64(1 << 40), near[:20] ^ np.uint64(3 << 9)]))
    links = simhash.fingerprint_links(spark.createDataFrame([(int(x),) for x in near.view(np.int64)], "fingerprint bigint"), tile=7)
    label = {r.node: r.component for r in simhash.connected_components(links).collect()}
    close = np.bitwise_count(near[:, None] ^ near) <= 2
    brute = near.view(np.int64).copy()
    while (lower := np.array([brute[row].min() for row in close])).tolist() != brute.tolist():
        brute = lower
    assert [label.get(int(x), int(x)) for x in near.view(np.int64)] == brute.tolist()
    by_id = {i: c for (i, _), c in found.items()}
    assert by_id[1] == by_id[2] == by_id[3] == 1 and by_id[4] == by_id[5] == by_id[6] == 4
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 4, 7, 8, None]


def test_different_texts_that_share_an_id_both_stay(spark):
    texts = [SENTENCE, "lorem ipsum dolor sit amet consectetur", "seven green bottles stood on a wall", "no rain fell in the hills that year"]
    rows = [(3, texts[0]), (5, texts[0]), (5, texts[1]), (9, texts[2]), (9, texts[2]), (9, texts[3])]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(3, texts[0]), (5, texts[1]), (9, texts[2]), (9, texts[3])])


def test_mix_meets_targets(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 400), ("c", 0)], "source string, size bigint")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 2250 words by weights 3, 1, 2, 3: a stops at 200, c at 0, b and null share the rest.
    assert targets["a"] == 200 and targets["c"] == 0 and targets[None] == 800 and targets["b"] == pytest.approx(1250)
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"), F.repeat(F.lit("w "), (F.col("id") % 97).cast("int")).alias("text"))
    rows = mixing.mix(many).toPandas()
    rows["taken"] = rows["copies"] * rows["size"]
    by_source = rows.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source.taken - by_source.target) <= 2).all() and rows.copies.max() <= 2
    again = mixing.mix(many).toPandas().set_index("doc_id").copies.sort_index()
    assert rows.set_index("doc_id").copies.sort_index().equals(again)
    repeated = mixing.mixed_documents(many)
    assert repeated.count() == rows.copies.sum() and repeated.columns == many.columns
    assert mixing.mix(docs).count() == len(DOCS) and mixing.mix(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_mix_passes_over_a_document_that_is_too_long(spark):
    number = F.col("id") % 61
    text = F.repeat(F.lit("w "), F.when(number == 0, 2000).otherwise(40))
    skewed = spark.range(61 * 16).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.floor(F.col("id") / 61)).alias("source"), text.alias("text"))
    rows = mixing.mix(skewed, weights=(1.0,), total_share=0.3).toPandas()
    rows["taken"], rows["of"] = rows["copies"] * rows["size"], rows["doc_id"] // 61
    by_source = rows.groupby("of").agg(taken=("taken", "sum"), target=("target", "first"))
    assert len(by_source) == 16 and (abs(by_source.taken - by_source.target) <= 20).all()


def test_mix_with_a_few_very_long_documents(spark):
    text = F.repeat(F.lit("w "), F.when(F.col("id") % 8000 == 7, 200_000).otherwise(20 + F.col("id") % 30).cast("int"))
    rows = mixing.mix(spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), text.alias("text")), weights=(1.0,), total_share=0.4)
    taken, target = rows.agg(F.sum(F.col("copies") * F.col("size")), F.first("target")).first()
    assert abs(taken - target) <= 20


def test_contamination_equals_scanning_for_every_window(spark, docs, empty):
    items = spark.createDataFrame([(1, SENTENCE), (1, SENTENCE), (2, "Word"), (3, None), (4, ""), (None, "no ID, here!"), (5, "lorem " * 12)], "item_id bigint, text string")
    found = {(r.id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in decontamination.contamination(docs, items).collect()}
    assert found == {
        (1, 16, 16, (1,)), (2, 16, 16, (1,)), (3, 16, 16, (1,)), (4, 0, 0, ()), (5, 0, 0, ()), (6, 0, 0, ()), (7, 2, 1, (2,)), (8, 6001, 0, ()), (None, 3, 3, ()),
    }
    assert decontamination.contamination(docs, items.where("false")).where("n_hit > 0").count() == 0
    assert decontamination.contamination(empty, items).count() == 0
    assert {r.doc_id for r in decontamination.without_contaminated(docs, items).collect()} == {4, 5, 6, 8}


def test_proximity_matches_in_any_order(spark):
    docs = spark.createDataFrame([(1, "gamma then beta then alpha"), (2, "alpha beta " + "x " * 50 + "gamma")], "doc_id bigint, text string")
    items = spark.createDataFrame([(9, "alpha beta gamma")], "item_id bigint, text string")
    index = decontamination.build_index(docs, items)
    near = decontamination.proximity_matches(index, within=10).join(index.documents, "row")
    assert [(r.id, r.item_id) for r in near.collect()] == [(1, 9)]


def test_quality_separates_classes_it_was_not_trained_on(spark, empty):
    good = [(i, f"{SENTENCE} {i} and some more words follow here", 1) for i in range(60)]
    bad = [(100 + i, "BUY!! NOW!! " * (3 + i % 5), 0) for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    model = quality.fit(rows.drop("quality"), rows.where("doc_id % 5 > 0").select("doc_id", "quality"))
    held = quality.with_quality(rows, model).where("doc_id % 5 = 0").collect()
    assert all((r.score >= 0.3) == (r.quality == 1) for r in held)
    odd = quality.with_quality(spark.createDataFrame(DOCS, SCHEMA), model).collect()
    assert len(odd) == len(DOCS) and all(0 <= r.score <= 1 for r in odd)
    untaught = quality.fit(empty, rows.select("doc_id", "quality"))
    assert quality.with_quality(empty, untaught).count() == 0
    assert quality.keep_good(rows, model).columns == rows.columns


ODD_TEXTS = [None, "", " ", "a  b", "\n\nx", "é ﬁ ① \u200b \u3000x", "▁▁ a▁b", "<s></s> <|endoftext|> x", "don't, I'll 's!", "x\t\ty ", "日本語 テスト", "a\r\nb  \n", "foo.\nBar baz", "g" * 3000]


def test_token_counts_equal_the_library(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").union(docs.select("text"))
    for row in token_counts.with_token_count(rows, "text", "n", path).collect():
        assert row.n == len(library.encode(row.text or "")), row.text


def test_token_shards_round_trip(spark, docs, empty, out_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    odd = spark.createDataFrame([(2**60 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id bigint, text string")
    rows = docs.select("doc_id", "text").union(odd)
    token_shards.write_shards(rows, out_dir, path, shard_ids=500)
    found = sorted(token_shards.read_documents(spark, out_dir).collect(), key=lambda r: r.start)
    expected = sorted(rows.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    start = 0
    for got, row in zip(found, expected, strict=True):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert (got.key, got.start, np.frombuffer(got.ids, dtype="<u4").tolist()) == (row.doc_id, start, ids)
        start += len(ids)
    by_key = token_shards.read_documents(spark, out_dir, keys=[7, 2**60 + 3, 99]).collect()
    assert {r.key for r in by_key} == {7, 2**60 + 3}
    assert token_shards.encoded_documents(empty, path).count() == 0


def test_documents_of_one_key_are_encoded_by_several_tasks(spark, out_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER_FILE)
    rows = spark.range(400).select(F.lit(None).cast("bigint").alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        token_shards.write_shards(rows, out_dir, path)
    finally:
        spark.conf.set(coalesce, before)
    assert spark.read.parquet(out_dir).count() > 1
    found = sorted(token_shards.read_documents(spark, out_dir).collect(), key=lambda r: r.start)
    encoder = token_shards.TextEncoder(path)
    end = np.array([token_shards.END_ID], dtype="<u4").tobytes()
    assert [bytes(r.ids) for r in found] == [encoder.whole(f"text {i}") + end for i in sorted(range(400), key=str)]


def test_hash_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    *index, slots = token_shards.build_index(keys)
    assert sorted(slots.tolist()) == list(range(len(keys)))
    assert (token_shards.find_slots(*index, keys) == slots).all()
    assert [token_shards.find_slots(*index, keys[i : i + 1])[0] for i in range(50)] == slots[:50].tolist()


def test_training_texts_are_picked_from_any_number_of_documents():
    for count in (0, 10, 50_000, 3_000_000, 5_000_000_000, 10**13):
        hashes, picked = personal_data.hash_share(4000, count)
        assert picked * count / hashes == pytest.approx(min(4000, count), rel=0.01)


def test_personal_data_patterns_and_field(spark, docs):
    card, phone = "4465758382889437", "+1 (212) 555-0143"
    texts = [f"some words {x} and more words {i}" for i in range(40) for x in (card, phone, "ann@mail.example.com", "10.1.2.3", "12345", "2021-04-05")]
    field = personal_data.train_field(texts)
    spans = personal_data.all_spans(f"call {phone} {card} now", field)
    assert [(k, e) for _, k, e in spans] == [(3, 5 + len(phone)), (2, 6 + len(phone) + len(card))]
    assert personal_data.pattern_spans(f"call {phone} {card} now") == []
    for text, kinds in (("a@b.com%x@y.com", [0, 0]), ("1.2.3.400", []), ("@@a@b.c", [0]), ("4465758382889438", []), (None, []), ("", [])):
        assert [k for _, k, _ in personal_data.pattern_spans(text)] == kinds
    found = personal_data.with_personal_data(docs, field)
    assert collections.Counter(len(r.personal_data) for r in found.collect()) == {0: len(DOCS)}
