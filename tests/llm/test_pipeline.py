"""Stages of the corpus pipeline on rows made up for the test."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string"
COPIED = " ".join(f"word{i}" for i in range(200))


def test_only_copies_go(spark):
    rows = [(1, COPIED), (2, COPIED), (3, "a text of its own, unlike the others"), (3, COPIED), (None, "no key"), (5, None), (6, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text"]
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[4], rows[5]}
    repeated = spark.createDataFrame([(1, COPIED)] * 3 + [(None, COPIED)] * 2 + [(None, "no key")] * 2, SCHEMA)
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, repeated, "").collect()), key=str) == [(1, COPIED), (None, "no key")]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_leave_other_columns_alone(spark, stage):
    """Columns named like an operator's own come through unchanged."""
    names = ["score", "rate", "start", "target", "copies", "row", "dropped_lines", "ambiguous", "lang_pred", "content", "size"]
    words = {"en": "the cat and the dog were sitting there with them", "fr": "le chat et les chiens sont assis avec nous ici"}
    rows = [(i, f"{words[lang]} {'abcdefghijklmnopqrst'[i] * 5} {i}", lang, "s", *[f"{i} {n}" for n in names]) for i in range(20) for lang in [("en", "fr")[i % 2]]]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    found = stage(spark, docs, "")
    assert found.schema.names == docs.schema.names
    kept = [tuple(r) for r in found.drop("text").collect()]
    assert kept and set(kept) <= {(r[0], *r[2:]) for r in rows}


def test_run_ends_with_tokens_of_the_kept_texts(spark, tiny_dir):
    import os

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = corpus_pipeline.run(spark, tiny_dir).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id").collect()}
    assert len(rows) > 50 and {r.doc_id for r in rows} < ids
    assert all(r.round_trip and r.n_tokens * 4 == len(r.token_ids) for r in rows)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_take_an_empty_table(spark, stage):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    found = stage(spark, empty, "")
    assert found.columns == empty.columns and found.count() == 0
