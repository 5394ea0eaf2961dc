"""The corpus pipeline from documents to token ids, on small made-up tables with odd rows."""

import os
import random

import pytest

import corpus_pipeline
from crankset.llm import page_text, personal_data, token_counts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, rank string, row string"


def _prose(seed, n_words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "lo", "ri", "ten", "mu", "sa"]) for _ in range(draw.randint(1, 4))) for _ in range(n_words))


def _tables(spark, folder, docs):
    rows = [(i, text, "en", "web", len(text or ""), "own", "own") for i, text in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in [*range(40), *range(100, 140)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", _prose(7, 30)), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    good = [(i, _prose(100 + i)) for i in range(40)]
    junk = [(100 + i, f"BUY!! {i} $$$ NOW!! " * (5 + i % 9)) for i in range(40)]
    copies = [(50, _prose(103)), (51, _prose(103).upper())]
    leaked = [(60, f"{_prose(8)} {_prose(7, 30)} {_prose(9)}")]
    odd = [(70, None), (71, ""), (72, None), (5, _prose(105)), (None, _prose(11))]
    return _tables(spark, tmp_path_factory.mktemp("corpus"), good + junk + copies + leaked + odd)


def test_pipeline_keeps_clean_documents_once(spark, data_dir):
    found = [r.doc_id for r in corpus_pipeline.run(spark, data_dir).collect()]
    # One source may take 1.5 times its words, so no clean document is left out.
    assert set(range(40)) <= set(found)
    assert not {50, 51, 60, *range(100, 140)} & set(found)
    assert max(found.count(i) for i in range(40)) <= 2


def test_every_stage_keeps_the_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, data_dir).columns == docs.columns


def test_pipeline_runs_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [])).count() == 0


def test_columns_are_added_to_empty_tables(spark, data_dir):
    none = spark.read.parquet(f"{data_dir}/documents.parquet").where("false")
    model_path = f"{os.environ['TOKENIZER_DIR']}/{token_counts.MODEL_FILE}"
    assert token_counts.with_token_count(none, "text", "n", model_path).count() == 0
    assert personal_data.with_personal_data(none, personal_data.train_field([])).count() == 0


def test_main_text_beside_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "http://h/1", "<p>a</p>", "own", "own"), (1, "http://h/1", "<p>a</p>", "own", "own")], "page_id bigint, url string, html string, host string, wrapper string")
    found = page_text.with_main_text(pages)
    assert found.columns == [*pages.columns, "main_text"]
    assert [(r.host, r.wrapper, r.main_text) for r in found.collect()] == [("own", "own", "a")] * 2
