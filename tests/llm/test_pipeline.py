"""The corpus pipeline's stages on small made-up documents."""

import os
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, version string, row int, _id string"


def _words(start, n=60):
    return " ".join(f"word{k}" for k in range(start, start + n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a benchmark, and labelled documents for the toxicity model."""
    base = str(tmp_path_factory.mktemp("corpus"))
    rude = "you utterly worthless garbage person"  # made up for the test
    rows = [(i, f"{_words(i * 3, 20)} {rude if i % 2 else 'kind regards'}", "en", "a", 1, "v", 1, "x") for i in range(80)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("item", _words(5000, 12))], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def _docs(spark):
    dirty = f"{_words(7000)} {_words(5000, 12)}"
    rows = [(1, _words(1000)), (1, _words(1000)), (2, _words(1000)), (2, _words(2000)), (3, _words(1001)), (None, _words(3000)), (None, _words(3000)),
            (None, dirty), (4, dirty), (4, _words(4000)), (5, None), (6, ""), (6, ""), (7, _words(8000) + " you utterly worthless garbage person" * 9)]
    return spark.createDataFrame([(i, t, None, "a", None, "v", 1, "x") for i, t in rows], SCHEMA)


def _kept(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_stages_decide_by_row(spark, tables):
    docs = _docs(spark)
    every = _kept(docs)
    stage = dict(corpus_pipeline.STAGES)

    calm = stage["toxicity"](spark, docs, tables)
    assert calm.columns == docs.columns and {i for i, _ in every - _kept(calm)} == {7}

    single = stage["near_duplicates"](spark, docs, tables)
    assert single.columns == docs.columns
    gone = Counter({(1, _words(1000)): 1, (2, _words(1000)): 1, (3, _words(1001)): 1, (None, _words(3000)): 1, (6, ""): 1})
    assert every - _kept(single) == gone

    clean = stage["decontamination"](spark, docs, tables)
    assert clean.columns == docs.columns and every - _kept(clean) == {key: n for key, n in every.items() if _words(5000, 12) in (key[1] or "")}

    assert stage["mixing"](spark, docs, tables).columns == docs.columns
    index = stage["token_files"](spark, docs, tables).collect()
    assert len(index) == sum(every.values()) and all(r["n_tokens"] >= 1 for r in index)


def test_stages_without_documents(spark, tables):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, _docs(spark).limit(0), tables).count() == 0, name


def test_all_stages(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 0
