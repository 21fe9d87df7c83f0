"""Accuracy on the rows that the learning queries hold back."""

from pyspark.sql import functions as F

from tallyspark.llm import queries
from tallyspark.sources.tables import load_table


def test_languages_of_held_out_rows(spark, small_dir):
    found = queries.language_predictions(spark, small_dir).where("held_out")
    truth = load_table(spark, small_dir, "documents").where("lang is not null").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_of_held_out_rows(spark, small_dir):
    found = queries.quality_scores(spark, small_dir).where("held_out")
    truth = load_table(spark, small_dir, "labels").where("quality is not null")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_toxicity_of_held_out_rows(spark, small_dir):
    found = queries.toxicity_scores(spark, small_dir).where("held_out").join(load_table(spark, small_dir, "labels"), "doc_id")
    wrong = found.agg(F.avg(F.when(F.col("toxic") == 0, F.col("predicted"))), F.avg(F.when(F.col("toxic") == 1, F.col("predicted")))).first()
    assert wrong[0] < 0.03 and wrong[1] > 0.4  # few toxic rows to learn from at this size
