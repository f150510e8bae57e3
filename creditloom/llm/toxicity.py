"""Toxicity scoring with a sentence-level SVM and a subsequence string kernel.

The kernel between two sentences is the sum of the word kernel over all pairs of their distinct
words. The Nystrom method (Williams and Seeger, 2001) approximates it with a few hundred landmark
words, so the SVM trains as a linear model and scoring needs one value per distinct word.

Labels may apply to single sentences or whole documents. Every sentence of a clean text is treated
as clean. A toxic text's label is propagated to the sentences containing cues: the word stems most
strongly associated with toxic texts. These positives are augmented by inserting a character into
the toxic word, and each round of hard negative mining adds the highest-scoring clean sentences to
the training set.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from random import Random
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.linear import LinearModel, calibrate, fit_hinge, sigmoid
from creditloom.llm.model_files import read_model, write_model
from creditloom.llm.rows import materialise_to_parquet
from creditloom.llm.sentences import MAX_WORD_BYTES, Sentences, top_n_per_text
from creditloom.llm.string_kernel import Landmarks, SubsequenceKernel
from creditloom.llm.tasks import map_arrow_partitions, per_text, iter_text_chunks
from creditloom.llm.texts import (
    Texts,
    coded,
    counts_to_group_ids,
    compute_cached,
    find_run_starts,
)
from creditloom.llm.training import Sample, SampleLimits, sample_labelled_documents
from creditloom.operators.frames import aggregate_by

SAMPLE_LIMITS = SampleLimits(rows_per_class=4000, bytes_per_class=12 << 20)

# A word's stems are its short prefixes and the full word. A trailing space marks the word's end.
_STEM_LENGTHS = (4, 5, 6, 7, 8, MAX_WORD_BYTES + 4)
_MAX_CUES = 4096
# Cue thresholds: frequency lift in toxic over clean texts, and log-likelihood ratio against chance.
_MIN_CUE_LIFT, _MIN_CUE_EVIDENCE = 20, 9.0
_MIN_CUE_CONTEXTS = 3
_SENTENCES_PER_TEXT = 3
_CALIBRATION_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters. ``n_sentences`` caps the toxic sentences and each round's clean ones."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    n_landmarks: int = 384
    n_sentences: int = 2000
    n_rounds: int = 2
    cost: float = 10.0


@dataclass(frozen=True)
class SentenceClassifier:
    """Sentence SVM whose margin is the bias plus the weighted word-to-landmark similarities."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def word_margins(self, words: pa.Array) -> np.ndarray:
        def compute_margins(uncached_words: list[str]) -> list[float]:
            chunks = self.landmarks.similarities(uncached_words)
            return np.concatenate(
                [(rows * self.weights).sum(axis=1) for _, rows in chunks]
            ).tolist()

        cache_key = repr(
            (self.landmarks.words, self.landmarks.kernel, self.weights.tolist())
        )
        return np.array(compute_cached(cache_key, words, compute_margins))

    def evidence(self, texts: Texts) -> np.ndarray:
        """Return each text's top sentence margin, signed gap to the second highest, and log length.

        A single toxic sentence may be a false positive, especially in a long text. Margins are
        clipped to [-1, 1] so that an obfuscated insult counts as much as a plain one.
        """
        sentences = Sentences.of(texts)
        codes, vocab = sentences.words.coded
        margins = sentences.sums(self.word_margins(vocab)[codes]) + self.bias
        top_indices, ranks = top_n_per_text(sentences.owners, margins, 2)
        top2 = np.full((len(texts), 2), -1.0)
        for rank in (0, 1):
            indices = top_indices[ranks == rank]
            top2[sentences.owners[indices], rank:] = margins[indices, None].clip(-1, 1)
        return np.column_stack(
            [top2[:, 0], np.diff(top2), np.log1p(sentences.words.per_text)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier calibrated to log-odds. With no classifier, only the bias is used."""

    machine: SentenceClassifier | None
    scaling: LinearModel

    def probabilities(self, texts: Texts) -> pa.Array:
        features = (
            self.machine.evidence(texts) if self.machine else np.empty((len(texts), 0))
        )
        return pa.array(
            sigmoid((features * self.scaling.weights).sum(axis=1) + self.scaling.bias)
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the toxicity probability, using every sentence and no other column.

        Null or empty texts are scored as if they had only clean sentences. Identical texts get
        identical scores, empty input gives empty output, and any existing ``score`` is replaced.
        """
        return docs.withColumn(
            "score", per_text(docs, text, self.probabilities, "double")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return docs.filter(
            per_text(docs, text, self.probabilities, "double") < threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file, which includes landmark words from the training texts."""
        metadata = {
            "slopes": self.scaling.weights.tolist(),
            "offset": self.scaling.bias,
        }
        if svm := self.machine:
            kernel = asdict(svm.landmarks.kernel)
            metadata |= {
                "landmarks": svm.landmarks.words,
                "kernel": kernel,
                "bias": svm.bias,
            }
        write_model(
            spark, path, "toxicity", metadata, svm.weights if svm else np.empty(0)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model, which reproduces the original's scores exactly."""
        metadata, weights = read_model(spark, path, "toxicity")
        calibration = LinearModel(np.array(metadata["slopes"]), metadata["offset"])
        if "landmarks" not in metadata:
            return cls(None, calibration)
        landmarks = Landmarks(
            metadata["landmarks"], SubsequenceKernel(**metadata["kernel"])
        )
        return cls(
            SentenceClassifier(landmarks, weights, metadata["bias"]), calibration
        )


class _TrainingSentence(NamedTuple):
    """A training sentence and the word that caused it to be selected."""

    sentence: tuple[str, ...]
    word: str


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bounds: SampleLimits = SAMPLE_LIMITS,
    settings: ToxicitySettings = ToxicitySettings(),
    text: str = "text",
    id_column: str = "doc_id",
) -> ToxicityModel:
    """Fit a model on a sample, capped by ``bounds``, of the texts labelled 1 (toxic) or 0 (clean).

    Null and conflicting labels are ignored, and texts are deduplicated. If only one class is
    present, every score equals its label. With no labels, or no words in any toxic text, every
    score is 0.
    """
    sample = sample_labelled_documents(docs, labels, label, bounds, text, id_column)
    only_label = sample.only_label(if_none=0)
    select = partial(_select_training_sentences, sample, settings.n_sentences)
    if only_label is None:
        cues = _find_toxic_cues(sample)
        score_words = partial(_score_words_by_cues, cues)
        if toxic := _select_multi_context_sentences(
            cues, select(1, score_words, floor=0)
        ):
            svm = _train(
                toxic, select(0, score_words, floor=-1), partial(select, 0), settings
            )
            return ToxicityModel(svm, _fit_calibration(svm, sample))
    return ToxicityModel(
        None, LinearModel(np.empty(0), math.inf if only_label else -math.inf)
    )


def _train(
    toxic: list[_TrainingSentence],
    clean: list[_TrainingSentence],
    mine_negatives: Callable[..., list[_TrainingSentence]],
    settings: ToxicitySettings,
) -> SentenceClassifier:
    """Train the sentence classifier with hard negative mining.

    Toxic words make up at most two thirds of the landmark budget; hard negatives supply the rest.
    """
    word_counts = Counter(ex.word for ex in toxic)
    words = [
        word
        for word, _ in word_counts.most_common(max(2 * settings.n_landmarks // 3, 1))
    ]
    rng = Random(0)
    positives = list(dict.fromkeys(ex.sentence for ex in toxic))
    positives += [_obfuscate_sentence(ex, word_counts, rng) for ex in toxic]
    negatives = [(), *(ex.sentence for ex in clean)]
    svm = _fit_sentence_classifier(positives, negatives, words, settings)
    for rounds_left in range(settings.n_rounds, 0, -1):
        hard_negatives = mine_negatives(svm.word_margins, floor=-1 - svm.bias)
        negatives = list(
            dict.fromkeys([*negatives, *(ex.sentence for ex in hard_negatives)])
        )
        n_words = len(words) + (settings.n_landmarks - len(words)) // rounds_left
        words = list(dict.fromkeys([*words, *(ex.word for ex in hard_negatives)]))[
            :n_words
        ]
        svm = _fit_sentence_classifier(positives, negatives, words, settings)
    return svm


def _fit_sentence_classifier(
    positives: Sequence[tuple[str, ...]],
    negatives: Sequence[tuple[str, ...]],
    landmark_words: Sequence[str],
    settings: ToxicitySettings,
) -> SentenceClassifier:
    landmarks = Landmarks(landmark_words, settings.kernel)
    sentences = [dict.fromkeys(sentence) for sentence in (*positives, *negatives)]
    sentence_ids = counts_to_group_ids([len(sentence) for sentence in sentences])
    similarities = np.zeros((len(sentences), len(landmarks)), np.float32)
    for chunk, rows in landmarks.similarities(
        [word for words in sentences for word in words]
    ):
        run_starts = find_run_starts(sentence_ids[chunk])
        similarities[sentence_ids[chunk][run_starts]] += np.add.reduceat(
            rows, run_starts
        )
    whitening = landmarks.whitening()
    examples = [(slice(None), features) for features in similarities @ whitening]
    labels = np.repeat([1, 0], [len(positives), len(negatives)])
    linear_model = fit_hinge(examples, labels, whitening.shape[1], settings.cost)
    return SentenceClassifier(
        landmarks, whitening @ linear_model.weights, linear_model.bias
    )


def _obfuscate_sentence(
    example: _TrainingSentence, toxic_words: Container[str], rng: Random
) -> tuple[str, ...]:
    """Insert a random character into the example's word and drop all unobfuscated toxic words."""
    # Inserting mid-word breaks the most subsequences, so it also covers other positions.
    midpoint = (len(example.word) + rng.randrange(2)) // 2
    obfuscated = (
        example.word[:midpoint]
        + rng.choice(ascii_lowercase + digits)
        + example.word[midpoint:]
    )
    return (obfuscated, *(word for word in example.sentence if word not in toxic_words))


def _fit_calibration(svm: SentenceClassifier, sample: Sample) -> LinearModel:
    def extract_features(texts: Texts) -> pa.Array:
        return pa.array(svm.evidence(texts).tolist())

    features_col = per_text(sample.texts, "text", extract_features, "array<double>")
    _, labels, features = zip(
        *sorted(sample.texts.select("draw", "label", features_col).collect())
    )
    features = np.array(features)
    labels = np.array(labels)
    calibration = calibrate(
        features, labels, sample.positive_share, _CALIBRATION_PENALTY
    )
    if calibration.weights[-1] > 0:
        # Text length may lower the score but must never raise it, so refit without it.
        features[:, -1] = 0
        calibration = calibrate(
            features, labels, sample.positive_share, _CALIBRATION_PENALTY
        )
    return calibration


def _iter_stems(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """For each stem length, yield the indices of the words with a new stem, and those stems."""
    space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    terminated_words = pc.binary_join_element_wise(
        words.view(pa.large_string()), space, empty
    )
    lengths = pc.utf8_length(terminated_words).to_numpy()
    for prev_length, length in pairwise((0, *_STEM_LENGTHS)):
        indices = np.flatnonzero(lengths > prev_length)
        yield indices, pc.utf8_slice_codeunits(
            terminated_words.take(indices), 0, length
        )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial clean and toxic counts per stem, counting each distinct word once per text."""
    for batch in batches:
        for chunk, texts in iter_text_chunks(batch["text"]):
            words = Sentences.of(texts).words
            codes, vocab = words.coded
            pairs = np.sort(words.owners << 32 | codes)
            text_ids, codes = np.divmod(pairs[find_run_starts(pairs)], 1 << 32)
            is_toxic = batch["label"][chunk].to_numpy()[text_ids]
            counts = [
                np.bincount(codes[is_toxic == x], minlength=len(vocab)) for x in (0, 1)
            ]
            for indices, stems in _iter_stems(vocab):
                stem_ids, stem_vocab = coded(stems)
                sums = [
                    np.bincount(stem_ids, count[indices]).astype(np.int64)
                    for count in counts
                ]
                yield pa.record_batch(
                    [stem_vocab.cast(pa.string()), *sums], ["stem", "clean", "toxic"]
                )


def _find_toxic_cues(sample: Sample) -> pa.Table:
    """Return stems associated with toxic texts, by descending ``evidence`` (log-likelihood ratio)."""
    partial_counts = map_arrow_partitions(
        sample.texts, _count_stems, "stem string, clean bigint, toxic bigint"
    )
    aggs = {"clean": "sum(clean)", "toxic": "sum(toxic)"}
    counts = materialise_to_parquet(
        aggregate_by(partial_counts, ["stem"], aggs), "stems"
    )
    n_clean, n_toxic = (1 + (n or 0) for n in aggregate_by(counts, [], aggs).first())
    clean = F.col("clean")
    toxic = F.col("toxic")
    toxic_share = n_toxic / (n_clean + n_toxic)
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (clean + toxic) / expected)
        ).otherwise(0)
        for observed, expected in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    cues = (
        counts.filter(toxic / n_toxic > _MIN_CUE_LIFT * clean / n_clean)
        .select("stem", log_likelihood_ratio.alias("evidence"))
        .orderBy(F.desc("evidence"), "stem")
        .limit(_MAX_CUES)
        .toArrow()
    )
    # With very few labels no stem is significant, so relax the threshold to keep the strongest.
    floor = min(_MIN_CUE_EVIDENCE, (pc.max(cues["evidence"]).as_py() or 0) / 2)
    return cues.filter(pc.greater_equal(cues["evidence"], floor))


def _find_strongest_cues(cues: pa.Table, words: pa.Array) -> np.ndarray:
    """Return the row index of each word's strongest cue, or ``len(cues)`` if no stem matches."""
    cue_indices = np.full(len(words), len(cues))
    for word_indices, stems in _iter_stems(words):
        matches = pc.index_in(stems, cues["stem"].cast(stems.type)).fill_null(len(cues))
        cue_indices[word_indices] = np.minimum(
            cue_indices[word_indices], matches.to_numpy()
        )
    return cue_indices


def _score_words_by_cues(cues: pa.Table, words: pa.Array) -> np.ndarray:
    return np.append(cues["evidence"].to_numpy(), 0)[_find_strongest_cues(cues, words)]


def _select_multi_context_sentences(
    cues: pa.Table, examples: list[_TrainingSentence]
) -> list[_TrainingSentence]:
    """Return an example per word whose cue occurs in several contexts, or the input if none does.

    Near-duplicates of one toxic text make any of its rare words look like a cue, but such words
    always occur in the same sentence or alongside the same stronger word.
    """
    occurrences = [(ex, word) for ex in examples for word in dict.fromkeys(ex.sentence)]
    cue_indices = _find_strongest_cues(
        cues, pa.array([word for _, word in occurrences], pa.large_string())
    )
    contexts = defaultdict(set)
    for cue_index, (ex, word) in zip(cue_indices, occurrences):
        contexts[cue_index].add(ex.sentence if word == ex.word else ex.word)
    return [
        _TrainingSentence(ex.sentence, word)
        for cue_index, (ex, word) in zip(cue_indices, occurrences)
        if cue_index < len(cues) and len(contexts[cue_index]) >= _MIN_CUE_CONTEXTS
    ] or examples


def _select_training_sentences(
    sample: Sample,
    limit: int,
    label: int,
    rate: Callable[[pa.Array], np.ndarray],
    floor: float,
) -> list[_TrainingSentence]:
    """Select the top-scoring sentences above ``floor`` from each text with the given label.

    Toxic sentences are sampled down to ``limit`` by hash so that rare insults stay represented.
    For clean sentences, the highest-scoring ones are kept.
    """

    def select_top_sentences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                sentences = Sentences.of(texts)
                codes, vocab = sentences.words.coded
                word_scores = rate(vocab)[codes]
                scores = sentences.sums(word_scores)
                selected, _ = top_n_per_text(
                    sentences.owners, scores, _SENTENCES_PER_TEXT
                )
                selected = selected[scores[selected] > floor]
                words = vocab.take(codes[sentences.peaks(selected, word_scores)]).cast(
                    pa.string()
                )
                columns = [sentences.spelled(selected), words, scores[selected]]
                yield pa.record_batch(columns, ["sentence", "word", "rating"])

    texts = sample.texts.filter(F.col("label") == label).select("text")
    candidates = map_arrow_partitions(
        texts,
        select_top_sentences,
        "sentence array<string>, word string, rating double",
    )
    sort_keys = (
        [F.xxhash64("sentence")]
        if label
        else [F.desc("rating"), F.xxhash64("sentence")]
    )
    rows = candidates.distinct().orderBy(sort_keys).take(limit)
    return [_TrainingSentence(tuple(row.sentence), row.word) for row in rows]
