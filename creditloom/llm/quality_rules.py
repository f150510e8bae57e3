"""Document quality filtering with fixed thresholds on text counts and a calibrated probability.

The probability comes from a logistic regression on hashed word and character n-grams. The counts
and probability are computed in a single pass over each Arrow batch, with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.linear import fit_logistic
from creditloom.llm.ngrams import (
    NgramClassifier,
    NgramFeatures,
    characters,
    word_shapes,
    words,
)
from creditloom.llm.rows import with_struct_fields
from creditloom.llm.tasks import per_text
from creditloom.llm.texts import NEWLINE, Texts, coded
from creditloom.llm.training import SampleLimits, sample_labelled_documents

FEATURES = NgramFeatures(
    ((words, range(1, 3)), (word_shapes, range(1, 3)), (characters, range(2, 4))),
    counted=True,
)
SAMPLE_LIMITS = SampleLimits(rows_per_class=2000, bytes_per_class=4 << 20)

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


def fit_quality_regression(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bounds: SampleLimits = SAMPLE_LIMITS,
    cost: float = 4.0,
    text: str = "text",
    id_column: str = "doc_id",
) -> NgramClassifier:
    """Fit a logistic regression on a sample of documents labelled 1 (good) or 0.

    ``bounds`` limits the sample size. Probabilities are calibrated on held-out margins to match the
    class balance of the full label set. Null and conflicting labels are ignored, and duplicates
    count once. If only one class is present, every probability equals that label. With no labels,
    every probability is 1.
    """
    sample = sample_labelled_documents(docs, labels, label, bounds, text, id_column)
    learner = partial(fit_logistic, width=FEATURES.width, cost=cost)
    return NgramClassifier.fit(sample, FEATURES, learner)


def apply_quality_rules(
    docs: DataFrame,
    model: NgramClassifier,
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
) -> DataFrame:
    """Add counts, a ``probability`` of good quality and filter flags, based on each full text.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in any 8-word window that occurs more than once). ``base_failed`` flags texts that are too short
    or too repetitive. ``kept`` is true if that flag is false and the probability meets its threshold.

    Null or empty texts have all-zero counts and fail. Thresholds are inclusive. Duplicate rows get
    identical results, empty input gives empty output, and existing columns with the same names are
    replaced.
    """

    def compute_metrics(texts: Texts) -> pa.Array:
        columns = [*compute_text_counts(texts), model.probabilities(texts)]
        return pa.StructArray.from_arrays(columns, [*COUNT_COLUMNS, "probability"])

    return_type = ", ".join(
        [*(f"{name} bigint" for name in COUNT_COLUMNS), "probability double"]
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )
    return with_struct_fields(
        docs, per_text(docs, text, compute_metrics, return_type)
    ).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("probability") >= thresholds.min_probability),
        }
    )


def compute_text_counts(texts: Texts) -> list[np.ndarray]:
    """Return one array of per-text counts for each column in ``COUNT_COLUMNS``."""
    n_excluded_bytes = texts.count(texts.blank | ~texts.begins_character)
    return [
        texts.words.per_text,
        np.diff(texts.offsets) - n_excluded_bytes,
        texts.count(texts.among(SYMBOLS)),
        _count_duplicate_lines(texts),
        _count_repeated_words(texts),
    ]


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    lines = texts.runs(texts.data != NEWLINE)
    word_starts = texts.words.starts
    has_word = np.searchsorted(word_starts, lines.ends) > np.searchsorted(
        word_starts, lines.starts
    )
    keys = np.sort((lines.owners << 32 | lines.coded[0])[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(texts: Texts) -> np.ndarray:
    """Count the words in each text that fall in a repeated window of ``WINDOW_WORDS`` words.

    Windows are extended one word at a time and pruned as soon as their prefix is unique.
    """
    (codes, _), text_indices = texts.words.coded, texts.words.owners
    starts = np.flatnonzero(
        np.arange(len(codes)) + WINDOW_WORDS <= texts.words.bounds[text_indices + 1]
    )
    group_ids = text_indices[starts]
    for offset in range(WINDOW_WORDS):
        group_ids, _ = coded(
            pa.array(group_ids.astype(np.int64) * len(codes) + codes[starts + offset])
        )
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[starts + offset] = True
    return np.bincount(text_indices[is_covered], minlength=len(texts))
