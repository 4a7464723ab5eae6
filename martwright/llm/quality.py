"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

One classifier uses a document's text and the other its metadata. In each round, both score all
unlabelled documents, and each passes its high-confidence predictions to the other as
pseudo-labels. Both are calibrated on held-out true labels, so a weak view produces few
pseudo-labels and contributes little to the combined score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    xxhash64,
)

from martwright.llm.documents import document_key
from martwright.llm.logistic import LinearModel, calibrate, fit_logistic
from martwright.llm.quality_views import ContentView, MetadataView, page_metadata
from martwright.operators.skew import lookup_join
from martwright.storage.workspace import Scratch, materialize

View = ContentView | MetadataView

# Every n-th labelled row of each class is held out for calibration.
_HOLDOUT_INTERVAL = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters. The training set size is bounded by these settings alone.

    At most `max_labelled` labelled documents are sampled. In each of the `rounds`, each view
    pseudo-labels about `exchanged` documents whose predicted class has a probability of at least
    `confidence`, matching the class balance of the true labels. `pseudo_weight` is the sample
    weight of a pseudo-label relative to a true label.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    exchanged: int = 1_000
    confidence: float = 0.95
    pseudo_weight: float = 0.25


@dataclass(frozen=True)
class QualityModel:
    """Calibrated view models, prior log-odds of a good document, and pseudo-label counts by view."""

    views: Mapping[View, LinearModel]
    prior: float
    labels_given: Mapping[str, int]

    def scores(self, from_features: bool = False) -> Column:
        """Return the `content`, `metadata` and `combined` probabilities that a document is good.

        Each row is scored independently on its full text, without a shuffle. Null text is treated
        as empty, and a null metadata value is its own category. With `from_features`, precomputed
        features are read from the column named after each view instead.
        """
        log_odds = {
            view.name: view.log_odds(model, col(view.name) if from_features else None)
            for view, model in self.views.items()
        }
        # The views are assumed conditionally independent given the class, so evidence is additive.
        log_odds["combined"] = sum(log_odds.values()) - self.prior
        return struct(
            *((1 / (1 + exp(-value))).alias(name) for name, value in log_odds.items())
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    metadata: Sequence[Column] | None = None,
) -> QualityModel:
    """Train a model on all `docs` and on `labels`, which give some `doc_id`s a 0/1 `quality`.

    `metadata` lists the categorical features of the metadata view and defaults to `page_metadata`.
    Duplicate labels are resolved by majority vote; a tie or a null leaves the document unlabelled.
    Duplicate rows count as one example. With no labels or no documents, every score is 0.5. No
    other columns of either table are read.
    """
    views = _build_views(metadata)
    with Scratch(docs.sparkSession) as scratch:
        return _co_train(
            _build_examples(docs, labels, views, scratch).drop("doc_id"), views, config
        )


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    metadata: Sequence[Column] | None = None,
) -> DataFrame:
    """Train a model as in `train_quality_model` and return each row's `doc_id` and `scores`.

    Scoring reuses the features stored for training, so each text is read only once. Duplicate
    rows and rows with a null id are preserved, and empty input gives an empty result.
    """
    views = _build_views(metadata)
    with Scratch(docs.sparkSession) as scratch:
        examples = _build_examples(docs, labels, views, scratch)
        scores = _co_train(examples.drop("doc_id"), views, config).scores(
            from_features=True
        )
        return materialize(examples.select("doc_id", scores.alias("scores")))


def _build_views(metadata: Sequence[Column] | None) -> tuple[View, View]:
    return ContentView(), MetadataView(metadata or page_metadata())


def _co_train(
    examples: DataFrame, views: Sequence[View], config: CoTrainingConfig
) -> QualityModel:
    labelled, unlabelled = (
        examples.where(predicate("label")) for predicate in (isnotnull, isnull)
    )
    sample = _sample_stratified(
        labelled.withColumn("stratum", lit(0)), {0: config.max_labelled}, 0
    )
    num_positive = int(sample["label"].to_numpy().sum())
    positive_rate = (num_positive + 1) / (len(sample) + 2)

    pseudo_labelled = {view: sample.slice(0, 0) for view in views}
    models = {
        view: _fit_view(view, sample, pseudo_labelled[view], config) for view in views
    }
    for round_no in range(1, config.rounds + 1):
        new_labels = _select_pseudo_labels(
            unlabelled, models, positive_rate, config, round_no
        )
        teachers = new_labels["stratum"].to_numpy() // 2
        for teacher, student in enumerate(reversed(views)):
            pseudo_labelled[student] = _upsert_labels(
                pseudo_labelled[student], new_labels.filter(teachers == teacher)
            )
            models[student] = _fit_view(
                student, sample, pseudo_labelled[student], config
            )
    counts = {
        teacher.name: len(pseudo_labelled[student])
        for teacher, student in zip(views, reversed(views))
    }
    return QualityModel(models, log(positive_rate / (1 - positive_rate)), counts)


def _build_examples(
    docs: DataFrame, labels: DataFrame, views: Sequence[View], scratch: Scratch
) -> DataFrame:
    """Return each row's `doc_id`, `key`, per-view features and `label` (null if unlabelled)."""
    majority_labels = scratch.keep(
        labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("vote"))
        .where(col("vote") != 0.5)
        .select("doc_id", (col("vote") > 0.5).cast("int").alias("label"))
    )
    key = xxhash64(document_key()).alias("key")
    features = (view.features().alias(view.name) for view in views)
    with Scratch(docs.sparkSession) as temp_scratch:
        doc_features = temp_scratch.keep(docs.select("doc_id", key, *features))
        return scratch.keep(
            lookup_join(doc_features, majority_labels, ["doc_id"], "left")
        )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: Mapping[View, LinearModel],
    positive_rate: float,
    config: CoTrainingConfig,
    round_no: int,
) -> pa.Table:
    """Sample high-confidence pseudo-labelled examples, with `stratum` = 2 * view index + label."""
    threshold = log(config.confidence / (1 - config.confidence))
    log_odds = array(
        *(view.log_odds(model, col(view.name)) for view, model in models.items())
    )
    label = (col("odds") > 0).cast("int")
    candidates = (
        unlabelled.select("*", posexplode_outer(log_odds).alias("view", "odds"))
        .where(F.abs("odds") >= threshold)
        .withColumns({"label": label, "stratum": 2 * col("view") + label})
        .drop("view", "odds")
    )
    quotas = [
        ceil(config.exchanged * fraction)
        for fraction in (1 - positive_rate, positive_rate)
    ]
    return _sample_stratified(
        candidates, dict(enumerate(quotas * len(models))), round_no
    )


def _sample_stratified(df: DataFrame, quotas: Mapping[int, int], seed: int) -> pa.Table:
    """Hash-sample about `quotas[stratum]` distinct rows per stratum, capped at the total quota."""
    counts = dict(df.groupBy("stratum").count().collect())
    fractions = lit(
        [quota / counts.get(stratum, 1) for stratum, quota in sorted(quotas.items())]
    )
    uniform_hash = xxhash64("key", lit(seed)) / 2.0**64 + 0.5
    sampled = df.where(uniform_hash <= fractions[col("stratum")]).distinct()
    return (
        sampled.orderBy(uniform_hash, "stratum").limit(sum(quotas.values())).toArrow()
    )


def _upsert_labels(existing: pa.Table, updates: pa.Table) -> pa.Table:
    """Merge `updates` into `existing`, keeping the latest label for each document."""
    combined = pa.concat_tables([updates, existing], promote_options="default")
    return combined.take(np.unique(combined["key"].to_numpy(), return_index=True)[1])


def _fit_view(
    view: View, labelled: pa.Table, pseudo_labelled: pa.Table, config: CoTrainingConfig
) -> LinearModel:
    examples = pa.concat_tables([labelled, pseudo_labelled], promote_options="default")
    features = view.matrix(examples[view.name].combine_chunks())
    labels = examples["label"].to_numpy()
    is_true_label = np.arange(len(examples)) < len(labelled)
    rank_in_class = np.where(labels == 1, labels.cumsum(), (1 - labels).cumsum())
    is_holdout = is_true_label & (rank_in_class % _HOLDOUT_INTERVAL == 0)
    weights = np.where(is_true_label, 1.0, config.pseudo_weight)
    model = fit_logistic(
        features[~is_holdout], labels[~is_holdout], weights[~is_holdout]
    )
    return calibrate(model, features[is_holdout], labels[is_holdout])
