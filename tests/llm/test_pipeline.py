"""Each stage of the corpus pipeline on small documents."""

import itertools
import os

import pytest

import corpus_pipeline

WORDS = [f"w{a}{b}" for a, b in itertools.product("abcdefgh", "ijklmnop")]
SCHEMA = "doc_id bigint, text string, lang string, source string, _copies int, _chosen_id string, doc string"


@pytest.fixture(scope="module")
def docs(spark):
    """Plain documents, copies, near copies and bad ones, with column names that the stages use themselves."""
    texts = [" ".join(WORDS[k:] + WORDS[:k]) for k in (0, 20, 40)]
    texts += [texts[0].capitalize(), texts[1].replace("wai", "x", 1), None, "", "too short", "spam spam spam " * 40]
    return spark.createDataFrame([(k, t, "en", f"s{k % 2}", 7, "clash", "clash") for k, t in enumerate(texts)], SCHEMA)


def _ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_stages_keep_what_they_should(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, "")
    assert _ids(good) == [0, 1, 2, 3, 4] and good.columns == docs.columns
    assert _ids(stages["exact dedup"](spark, docs, "")) == [1, 2, 3, 4, 6, 7, 8]
    near = stages["near dedup"](spark, docs.filter("doc_id < 5"), "")
    assert len(_ids(near)) < 5 and near.columns == docs.columns
    mixed = stages["source mix"](spark, docs, "")
    assert mixed.columns == docs.columns and set(_ids(mixed)) <= set(range(9)) and {r._copies for r in mixed.collect()} == {7}
    assert [len(r.ids) > 0 for r in stages["sentence pieces"](spark, docs, "").orderBy("doc_id").collect()] == [True] * 5 + [False] * 2 + [True] * 2


def test_the_whole_pipeline(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "ids"] and set(_ids(found)) <= {1, 2, 3, 4} and "TOKENIZER_DIR" in os.environ
