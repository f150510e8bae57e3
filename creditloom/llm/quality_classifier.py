"""A quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each n-gram indicator is scaled by its log-count ratio between good and bad texts. A linear SVM on
these features can rely on discriminative n-grams with little regularisation penalty, so it needs
few labels.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from creditloom.llm.linear import Example, LinearModel, fit_hinge
from creditloom.llm.ngrams import NgramClassifier, NgramFeatures, word_shapes, words
from creditloom.llm.training import SampleLimits, sample_labelled_documents

FEATURES = NgramFeatures(
    ((words, range(1, 3)), (word_shapes, range(1, 5))), counted=False
)
SAMPLE_LIMITS = SampleLimits(rows_per_class=4000, bytes_per_class=8 << 20)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bounds: SampleLimits = SAMPLE_LIMITS,
    cost: float = 1.0,
    text: str = "text",
    id_column: str = "doc_id",
) -> NgramClassifier:
    """Fit an NBSVM on a sample of documents labelled 1 (good) or 0, limited by ``bounds``.

    Scores are calibrated on held-out margins. Null and conflicting labels are ignored, and
    duplicates count once. If only one class is present, every score equals that label. With no
    labels, every score is 1.
    """
    sample = sample_labelled_documents(docs, labels, label, bounds, text, id_column)
    return NgramClassifier.fit(sample, FEATURES, partial(fit_scaled_svm, cost=cost))


def log_count_ratios(
    examples: Sequence[Example], labels: np.ndarray, width: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to class 0."""
    counts = np.zeros((2, width))
    for (feature_indices, _), label in zip(examples, labels):
        counts[label, feature_indices] += 1
    # Most hash buckets are empty, and smoothing them would outweigh the observed counts.
    seen = counts.any(axis=0)
    ratios = np.zeros(width, np.float32)
    negative, positive = counts[:, seen] + 1
    ratios[seen] = np.log(positive / positive.sum() / (negative / negative.sum()))
    return ratios


def fit_scaled_svm(
    examples: Sequence[Example], labels: np.ndarray, cost: float
) -> LinearModel:
    """Fit an SVM on indicators scaled by log-count ratios, and fold the ratios into its weights."""
    ratios = log_count_ratios(examples, labels, FEATURES.width)
    scaled_examples = [
        (indices, values * ratios[indices]) for indices, values in examples
    ]
    svm = fit_hinge(scaled_examples, labels, FEATURES.width, cost)
    return LinearModel(svm.weights * ratios, svm.bias)
