"""Test both quality models on held-out texts, and text counts against a brute-force reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.linear import calibrate, fit_hinge, fit_logistic, sigmoid
from creditloom.llm.quality_classifier import fit_quality_classifier, log_count_ratios
from creditloom.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
    fit_quality_regression,
    compute_text_counts,
)
from creditloom.llm.texts import Texts
from creditloom.llm.training import SampleLimits, sample_labelled_documents
from creditloom.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    make_labels_df,
    prose,
    with_conflicting_columns,
    make_docs_df,
    split_words,
)
from tests.support import index_by_key

FIT_FUNCTIONS = [fit_quality_classifier, fit_quality_regression]


def make_labelled_texts(seed: int, n_texts: int) -> tuple[list[str], list[int]]:
    """Generate synthetic texts and labels, corrupting a quarter of the texts in one of three ways."""
    rng, texts = Random(seed), []
    for i in range(n_texts):
        words = prose(rng, rng.randint(30, 200)).split()
        corrupted = {
            0: [word.upper() + "!!" for word in words],
            4: [word + " >>" for word in words],
            8: [word for word in words[:20] for _ in range(5)],
        }
        texts.append(" ".join(corrupted.get(i % 12, words)))
    return texts, [int(i % 4 > 0) for i in range(n_texts)]


@pytest.fixture(scope="module", params=FIT_FUNCTIONS)
def model(request, spark):
    texts, labels = make_labelled_texts(1, 240)
    return request.param(
        documents(spark, texts), make_labels_df(spark, "quality", labels)
    )


def plain_counts(text: str) -> list[int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a b c ", "a ", "é\xa0", "\n", "\r", "#|", "x y z w\n"])
        ),
        min_size=1,
    )
)
def test_text_counts_match_brute_force(fragment_lists):
    texts = [
        "".join(fragments) * repeats
        for fragments in fragment_lists
        for repeats in (1, 3)
    ]
    assert np.column_stack(compute_text_counts(Texts.of(texts))).tolist() == list(
        map(plain_counts, texts)
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    texts, labels = make_labelled_texts(2, 240)
    scores = np.array(
        collect_in_id_order(model.score(documents(spark, texts)), "score")
    )
    assert ((scores >= 0.3) == labels).mean() >= 0.99
    assert scores.mean() == pytest.approx(0.75, abs=0.03)


def test_score_depends_only_on_full_text(spark, model):
    prefix = prose(Random(3), 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        prefix,
        prefix + " " + prose(Random(4), 200_000).upper().replace(" ", "!! "),
    ]
    scores = collect_in_id_order(
        model.score(with_conflicting_columns(documents(spark, texts), "score")), "score"
    )
    assert scores == [
        model.probabilities(Texts.of([text or ""]))[0].as_py() for text in texts
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[-1] < scores[-2]
    assert model.score(documents(spark, [])).collect() == []


def test_quality_rules_apply_all_thresholds(spark, model):
    distinct_words = [f"w{i}" for i in range(70)]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(Random(5), 19),
        prose(Random(5), 20),
        make_labelled_texts(6, 1)[0][0],
    ]
    texts += [
        " ".join(distinct_words[:n] + list("abcdefghijklmno") * 2) for n in (70, 69)
    ]
    docs = with_conflicting_columns(documents(spark, texts), "n_words KEPT _fields")
    rows = index_by_key(apply_quality_rules(docs, model), "doc_id")
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert [row[name] for name in COUNT_COLUMNS] == plain_counts(text or "")
        assert row["kept"] == (not row["base_failed"] and row["probability"] >= 0.5)
    threshold_rows = [
        rows[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS), len(texts))
    ]
    assert [row["base_failed"] for row in threshold_rows] == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert [row["kept"] for row in threshold_rows[:3]] == [False, True, False]
    assert (
        apply_quality_rules(docs, model, QualityThresholds(0, 100, 0))
        .filter("NOT kept")
        .isEmpty()
    )
    assert apply_quality_rules(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize(("labels", "score"), [([], 1), ([0, None], 0)])
def test_score_is_constant_when_a_class_is_missing(spark, fit, labels, score):
    docs = documents(spark, ["a b", None])
    model = fit(docs, make_labels_df(spark, "quality", labels))
    assert collect_in_id_order(model.score(docs), "score") == [score, score]


def test_sample_respects_limits_and_excludes_invalid_and_duplicate_rows(spark):
    rows = [(n, f"good {n:03}") for n in range(100)] + [
        (None, "no id"),
        (200, "disputed"),
    ]
    rows += [
        (201, "copy"),
        (201, "copy"),
        (202, "copy"),
        (203, "unlabelled"),
        (204, None),
    ]
    label_rows = [(n, 1) for n in range(100)] + [
        (None, 0),
        (200, 0),
        (200, 1),
        (201, 0),
        (202, 0),
    ]
    labels = create_local_df(
        spark, [*label_rows, (203, None), (204, 0), (999, 0)], "doc_id bigint, y int"
    )
    for limits, n_positive in ((SampleLimits(10, 1000), 10), (SampleLimits(10, 30), 4)):
        sample = sample_labelled_documents(
            make_docs_df(spark, rows), labels, "y", limits, "text", "doc_id"
        )
        assert (sample.class_sizes, sample.positive_share) == (
            (2, n_positive),
            100 / 103,
        )
        texts = sample.texts.collect()
        assert len(texts) == 2 + n_positive and {
            r.text for r in texts if not r.label
        } == {"", "copy"}


def test_log_count_ratios_match_hand_computed_values():
    examples = [(np.array(indices), None) for indices in ([0, 1], [0], [1, 2])]
    ratios = log_count_ratios(examples, np.array([1, 1, 0]), 4)
    assert np.exp(ratios) == pytest.approx([3 / 6 * 5, 2 / 6 * 5 / 2, 1 / 6 * 5 / 2, 1])


@pytest.mark.parametrize(
    ("fit", "loss"),
    [
        (fit_hinge, lambda m: np.maximum(1 - m, 0)),
        (fit_logistic, lambda m: np.logaddexp(0, -m)),
    ],
)
def test_dual_coordinate_descent_converges_to_minimum(fit, loss):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 3))
    labels = (points @ [1, -2, 0] + rng.normal(size=200) > 0.5).astype(int)
    model = fit([(slice(None), point) for point in points], labels, 3, 0.2)

    def objective(w: np.ndarray) -> float:
        return w @ w / 2 + 0.2 * loss((2 * labels - 1) * (points @ w[:3] + w[3])).sum()

    solution = np.append(model.weights, model.bias)
    perturbed_objectives = [
        objective(solution + step) for step in rng.normal(0, 0.05, (500, 4))
    ]
    assert objective(solution) <= 1.002 * min(perturbed_objectives)


def test_calibration_recovers_true_odds_from_a_balanced_sample():
    rng = np.random.default_rng(2)
    margins = rng.normal(size=60_000)
    labels = (rng.random(60_000) < sigmoid(2 * margins - 3)).astype(int)
    balanced_indices = np.concatenate(
        [np.flatnonzero(labels == label)[:5000] for label in (0, 1)]
    )
    calibrator = calibrate(
        margins[balanced_indices], labels[balanced_indices], labels.mean()
    )
    assert (calibrator.weights[0], calibrator.bias) == pytest.approx((2, -3), abs=0.15)
