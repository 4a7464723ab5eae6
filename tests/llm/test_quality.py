import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from martwright.llm.documents import read_table
from martwright.llm.logistic import LinearModel, calibrate
from martwright.llm.quality import (
    CoTrainingConfig,
    score_documents,
    train_quality_model,
)
from martwright.llm.queries import document_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, words
from tests.support.compare import rows

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_DDL = "doc_id long, quality int"


def test_classifies_held_out_documents(spark, large_sample):
    docs_df, labels_df = (
        read_table(spark, large_sample, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    model = train_quality_model(docs_df, labels_df.where(~is_held_out))
    held_out_df = docs_df.join(labels_df.where(is_held_out), "doc_id")
    scored_pdf = held_out_df.select(
        "quality", model.scores()["combined"].alias("score")
    ).toPandas()
    keep_rate = (scored_pdf["score"] >= 0.5).groupby(scored_pdf["quality"]).mean()
    assert keep_rate[1] > 0.995 and keep_rate[0] < 0.03
    assert ((scored_pdf["score"] - scored_pdf["quality"]) ** 2).mean() < 0.005


def test_co_training_propagates_pseudo_labels_between_views(spark):
    """Co-training learns to reject digit-only documents, which have no labels.

    All-caps spam is labelled low quality. It also appears in an unlabelled source whose other
    documents contain only digits.
    """
    rng = random.Random(1)
    generators = {
        "prose": lambda: " ".join(
            word.replace("w", "the ") for word in words(rng, 30, 1)
        )
        + ".",
        "shouting": lambda: "BUY!! NOW!! " * 15,
        "digits": lambda: " ".join(str(rng.randrange(10**5)) for _ in range(30)),
    }
    specs = [("prose", "press")] * 300 + [("shouting", "forum")] * 300
    specs += (
        [("prose", "press")] * 600
        + [("shouting", "farm")] * 600
        + [("digits", "farm")] * 600
    )
    input_rows = [
        (n, generators[kind](), "en", source, 180)
        for n, (kind, source) in enumerate(specs)
    ]
    docs_df = spark.createDataFrame(input_rows, DOCUMENTS_DDL)
    labels_df = spark.createDataFrame(
        [(n, int(n < 300)) for n in range(600)], LABELS_DDL
    )

    def train_and_score_digits(rounds):
        model = train_quality_model(
            docs_df, labels_df, CoTrainingConfig(rounds=rounds, pseudo_weight=1)
        )
        return (
            docs_df.where(col("doc_id") == len(specs) - 1)
            .select(model.scores())
            .first()[0],
            model,
        )

    (baseline, _), (co_trained, model) = train_and_score_digits(
        0
    ), train_and_score_digits(2)
    assert baseline.metadata > 0.3 and baseline.content > 0.3
    assert co_trained.metadata < 0.05 and co_trained.content < 0.05
    assert min(model.labels_given.values()) > 0


def test_calibration_corrects_overconfident_model():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(5_000, 1))
    labels = (rng.random(5_000) < 1 / (1 + np.exp(1 - features[:, 0]))).astype(int)
    model = calibrate(LinearModel(np.array([10.0]), 0.0), features, labels)
    assert (model.weights[0], model.offset) == pytest.approx((1, -1), abs=0.1)


def test_edge_case_rows_with_uninformative_labels_get_neutral_scores(spark):
    input_rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 500_000])
    ]
    input_rows += [input_rows[3], (None, "no id", "en", "web", -5)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(input_rows, DOCUMENTS_DDL), "label key content quality"
    )
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (None, 0), (99, 0)], LABELS_DDL
    )
    model = train_quality_model(
        docs_df,
        with_conflicting_columns(labels_df, "text vote"),
        CoTrainingConfig(rounds=1),
    )
    assert rows(docs_df.select(model.scores())) == [((0.5, 0.5, 0.5),)] * len(
        input_rows
    )

    labels_df = spark.createDataFrame([(0, 1), (3, 1), (3, 1), (3, 0)], LABELS_DDL)
    model = train_quality_model(docs_df, labels_df, CoTrainingConfig(rounds=1))
    assert all(
        0.5 <= score < 1
        for (score,) in rows(docs_df.select(model.scores()["combined"]))
    )
    scored_df = score_documents(docs_df, labels_df, CoTrainingConfig(rounds=1))
    assert rows(scored_df) == rows(docs_df.select("doc_id", model.scores()))


def test_empty_input_returns_no_rows(spark):
    docs_df = spark.createDataFrame([], DOCUMENTS_DDL)
    labels_df = spark.createDataFrame([], LABELS_DDL)
    assert (
        docs_df.select(train_quality_model(docs_df, labels_df).scores()).collect() == []
    )
    assert (
        score_documents(docs_df, labels_df, CoTrainingConfig(rounds=1)).collect() == []
    )


def test_every_sample_document_is_scored(spark, sample):
    scored_pdf = document_quality(spark, sample).toPandas()
    assert len(scored_pdf) == read_table(spark, sample, "documents").count()
    assert (
        0.8 < scored_pdf["keep"].mean() < 0.92
        and scored_pdf["score"].between(0, 1).all()
    )
