"""Toxicity scoring with weak supervision.

1. Fixed lexicons, regex patterns and lexicons mined from any available labels act as voters (labelling functions).
2. A generative label model learns the voters' accuracies and correlations from the counts of all vote patterns.
3. A logistic regression is trained on its posterior labels. Its features include words and stems as well as the
   votes, so it also learns terms that no voter covers.

The data collected in step 2 is bounded only by the number of voters. Mining and training use a bounded sample, and
the full corpus is only scanned, never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm import batches, voters
from meterflow.llm.corpus import bounded_sample, sanitize_text
from meterflow.llm.label_model import LabelModel
from meterflow.llm.voters import VoterEnsemble
from meterflow.session import cached, staged

THRESHOLD = 0.3
TERM_PRECISION = 0.75
# Feature value of a vote. Terms have a value of 1, so regularization penalizes a rare word more than a voter.
VOTE_SIZE = 4
# Weight of an example with its votes masked. Kept small so a term needs many toxic texts to be predictive on its own.
MASKED_VOTES_WEIGHT = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. `weights` has one entry per voter in `panel`, followed by one per term."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        sample_rows: int = 20_000,
        max_terms: int = 20_000,
        lexicons: Mapping[str, Sequence[str]] = voters.LEXICONS,
        patterns: Mapping[str, str] = voters.PATTERNS,
    ) -> ToxicityModel:
        """Fit the model on `docs` and optional `labels` with columns `doc_id` and `toxic` (0 or 1).

        The classifier is trained on at most `sample_rows` labelled and `sample_rows` unlabelled documents, sampled by
        ID hash and deduplicated by text. Each of the two mining steps adds at most `max_terms` terms. Null labels and
        labels for unknown documents are ignored, and a document with conflicting labels is treated as toxic.
        """
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        if labels is None:
            labels = texts.select("doc_id", F.lit(0).alias("toxic")).limit(0)
        with _sample_training_texts(texts, labels, sample_rows) as sample:
            labelled = sample.filter(F.col("toxic").isNotNull())
            lexicons = {
                **lexicons,
                **voters.group_terms_by_form(
                    voters.mine_toxic_terms(labelled, TERM_PRECISION, max_terms)
                ),
            }
            ensemble = VoterEnsemble(lexicons, patterns)
            label_model = _fit_label_model(
                ensemble, texts.unionByName(labelled, allowMissingColumns=True)
            )

            posterior_udf = batches.sliced_udf(
                lambda batch: pa.array(label_model.posterior(ensemble.read(batch)[0])),
                "double",
            )
            with cached(
                sample.withColumn(
                    "toxic", F.coalesce("toxic", posterior_udf(F.col("text")))
                )
            ) as examples:
                extended_ensemble = VoterEnsemble(
                    lexicons,
                    patterns,
                    voters.mine_toxic_terms(examples, TERM_PRECISION, max_terms),
                )
                return cls(
                    extended_ensemble,
                    label_model,
                    *_fit_classifier(extended_ensemble, examples),
                )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1) and `predicted` for every row. Null and empty texts score as non-toxic."""
        scored = docs.select("doc_id", self._score().alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, with all their columns."""
        return docs.filter(self._score() < threshold)

    def _score(self) -> Column:
        ensemble = self.panel
        weights = self.weights
        intercept = self.intercept

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            features, offsets = _extract_features(ensemble, texts)
            margin = intercept + batches.sums_between(weights[features], offsets)
            return pa.array(np.exp(-np.logaddexp(0, -margin)))

        return batches.sliced_udf(predict_probabilities, "double")(sanitize_text())


@contextmanager
def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, rows: int
) -> Iterator[DataFrame]:
    """Yield a bounded sample with `doc_id`, `text` and `toxic`. Its IDs are broadcast to avoid shuffling the corpus."""
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("double").alias("toxic")
    )
    ids = (
        texts.select("doc_id", F.lit(True).alias("present"))
        .unionByName(binary_labels, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"), F.max("present").alias("present"))
        .filter("present")
        .drop("present")
    )
    strata = F.col("toxic").isNotNull(), F.col("toxic").isNull()
    with staged(ids, "toxicity-ids") as staged_ids:
        totals = staged_ids.agg(*map(F.count_if, strata)).first()
        labelled, unlabelled = (
            bounded_sample(staged_ids.filter(stratum), "doc_id", rows, n)
            for stratum, n in zip(strata, totals)
        )
        sampled_texts = texts.join(F.broadcast(labelled.union(unlabelled)), "doc_id")
        with staged(
            sampled_texts.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id")),
            "toxicity-sample",
        ) as sample:
            yield sample


def _fit_label_model(ensemble: VoterEnsemble, texts: DataFrame) -> LabelModel:
    num_voters = len(ensemble.names)

    def encode_votes(batch: pa.Array) -> pa.Array:
        return batches.pack_bytes(
            ensemble.read(batch)[0].tobytes(), np.arange(len(batch) + 1) * num_voters
        )

    votes = batches.sliced_udf(encode_votes, "binary")(F.col("text")).alias("votes")
    vote_counts = (
        texts.select(votes, "toxic")
        .groupBy("votes", "toxic")
        .count()
        .toArrow()
        .sort_by("votes")
    )
    vote_matrix = np.frombuffer(
        b"".join(vote_counts["votes"].to_pylist()), np.int8
    ).reshape(-1, num_voters)
    return LabelModel.fit(
        vote_matrix, vote_counts["count"].to_numpy(), vote_counts["toxic"].to_numpy()
    )


def _extract_features(
    ensemble: VoterEnsemble, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature indices of the voters and terms that match each text, and the per-text offsets."""
    votes, text_idx, term_idx = ensemble.read(texts)
    num_features = len(ensemble.names) + len(ensemble.terms)
    vote_text_idx, voter_idx = np.nonzero(votes)
    flat_term_idx = np.unique(text_idx * num_features + len(ensemble.names) + term_idx)
    flat_idx = np.sort(
        np.concatenate(
            [
                np.repeat(vote_text_idx * num_features + voter_idx, VOTE_SIZE),
                flat_term_idx,
            ]
        )
    )
    return flat_idx % num_features, np.searchsorted(
        flat_idx, np.arange(len(texts) + 1) * num_features
    )


def _fit_classifier(
    ensemble: VoterEnsemble, examples: DataFrame
) -> tuple[np.ndarray, float]:
    """Minimize the expected log loss, using one probability-weighted row per class for each distinct feature set.

    The votes alone determine a posterior label. So that terms outside the lexicons also get a weight, an example
    that contains any is added a second time with only those terms.
    """
    non_lexicon_terms = F.filter(
        "all", lambda feature: feature >= len(ensemble.names) + ensemble.listed_terms
    )
    views = F.when(
        F.size(non_lexicon_terms) > 0, F.array("all", non_lexicon_terms)
    ).otherwise(F.array("all"))
    sample_weight = F.when(F.col("hidden") == 1, MASKED_VOTES_WEIGHT).otherwise(1.0)
    features_udf = batches.sliced_udf(
        lambda texts: batches.pack(*_extract_features(ensemble, texts)), "array<long>"
    )
    train_df = (
        examples.select(features_udf(F.col("text")).alias("all"), "toxic")
        .select(F.posexplode(views).alias("hidden", "view"), "toxic")
        .groupBy(F.col("view").cast("array<string>").alias("present"))
        .agg(
            F.array(
                F.sum(sample_weight * (1 - F.col("toxic"))),
                F.sum(sample_weight * F.col("toxic")),
            ).alias("weights")
        )
        .select("present", F.posexplode("weights").alias("label", "weight"))
        .coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    )
    weights = np.zeros(len(ensemble.names) + len(ensemble.terms))
    with cached(train_df):
        sums = (
            F.sum("weight"),
            F.sum(F.col("weight") * F.col("label")),
            F.sum(F.size("present")),
        )
        total_weight, toxic_weight, feature_count = (
            value or 0 for value in train_df.agg(*sums).first()
        )
        if not feature_count or min(toxic_weight, total_weight - toxic_weight) < 0.5:
            return weights, math.log(
                (toxic_weight + 0.1) / (total_weight - toxic_weight + 1)
            )
        vectorizer = CountVectorizer(inputCol="present", outputCol="features").fit(
            train_df
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=0.3 / total_weight,
            standardization=False,
            maxIter=50,
        )
        model = regression.fit(vectorizer.transform(train_df))
    weights[[int(feature_idx) for feature_idx in vectorizer.vocabulary]] = (
        model.coefficients.toArray()
    )
    return weights, model.intercept
