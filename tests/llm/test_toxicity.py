"""Test the subsequence kernel against a reference, and the toxicity model on obfuscated insults.

The texts are synthetic: invented words with a few mild insults inserted.
"""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from creditloom.llm.sentences import MAX_SENTENCE_WORDS, MAX_WORD_BYTES, Sentences
from creditloom.llm.string_kernel import Landmarks, SubsequenceKernel
from creditloom.llm.texts import Texts
from creditloom.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    make_labels_df,
    prose,
    with_conflicting_columns,
)

INSULTS = ("idiot", "stupid", "pathetic", "worthless")
WORDS = ["idiot", "idxiot", "i", "aaaaaaa", "otidi", "größer", "grosser", "🚚🚚"]


def insulting(random: Random, n_words: int) -> str:
    words = prose(random, n_words).split(" ")
    for _ in range(2):
        words.insert(random.randrange(len(words)), random.choice(INSULTS))
    return " ".join(words)


def make_labelled_texts(
    seed: int, n_texts: int, max_words: int
) -> tuple[list[str], list[int]]:
    rng = Random(seed)
    labels = [int(i % 5 == 0) for i in range(n_texts)]
    return [
        (insulting if y else prose)(rng, rng.randint(5, max_words)) for y in labels
    ], labels


@pytest.fixture(scope="module", params=[8, 300], ids=["sentences", "documents"])
def model(request, spark):
    texts, labels = make_labelled_texts(1, 600, request.param)
    return fit_toxicity(documents(spark, texts), make_labels_df(spark, "toxic", labels))


def predict_scores(model, texts: list[str]) -> np.ndarray:
    return model.probabilities(Texts.of(texts)).to_numpy()


def reference_kernel(kernel: SubsequenceKernel, a: str, b: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return weights

    def dot_product(left: Counter, right: Counter) -> float:
        return sum(weight * right[subsequence] for subsequence, weight in left.items())

    u = compute_subsequence_weights(a)
    v = compute_subsequence_weights(b)
    return (
        dot_product(u, v) / math.sqrt(dot_product(u, u) * dot_product(v, v))
    ) ** kernel.degree


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 9, 0.4, 1)]
)
def test_kernel_and_nystrom_features_match_brute_force(kernel):
    landmarks = Landmarks(WORDS, kernel)
    expected = np.array(
        [[reference_kernel(kernel, a, b) for b in WORDS] for a in [*WORDS, "zzz"]]
    )
    actual = np.vstack([rows for _, rows in landmarks.similarities([*WORDS, "zzz"])])
    assert actual == pytest.approx(expected, abs=1e-5)
    features = actual @ landmarks.whitening()
    assert features @ features[:-1].T == pytest.approx(expected, abs=1e-4)


def test_sentence_splitting_normalises_obfuscation_without_truncation():
    texts = ["You,I.D.I.O.T! s t u p i d ÄB\na b cd", "", "...", "€" * 50 + " ab" * 60]
    sentences = Sentences.of(Texts.of(texts))
    sentence_words = sentences.spelled(np.arange(len(sentences))).to_pylist()
    assert sentence_words[:3] == [["you", "idiot"], ["stupid", "äb"], ["a", "b", "cd"]]
    assert sentences.owners.tolist() == [0, 0, 0, 3, 3, 3]
    assert "".join(sum(sentence_words[3:], [])) == texts[3].replace(" ", "")
    assert max(map(len, sentence_words)) == MAX_SENTENCE_WORDS
    assert max(len(word.encode()) for word in sentence_words[3]) < MAX_WORD_BYTES + 4


def test_classifies_held_out_texts(model):
    texts, labels = make_labelled_texts(2, 500, 300)
    assert ((predict_scores(model, texts) >= 0.3) == labels).mean() >= 0.99


def test_detects_obfuscated_insults(model):
    obfuscated_insults = [
        "I.D.I.O.T",
        "s t u p i d",
        "pa-the-tic",
        "stuupid",
        "worth7less",
        "pathxetic",
    ]
    assert (
        predict_scores(
            model, [f"Ka lomi {word} tu ves." for word in obfuscated_insults]
        )
        >= 0.3
    ).all()
    assert (
        predict_scores(model, ["Ka lomi tu ves.", "Ka lomi studio tu ves.", "tu " * 24])
        < 0.3
    ).all()


def test_score_depends_only_on_full_text(spark, model):
    long_text = prose(Random(3), 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " Ka idiot. Lo stupid",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "score")
    scores = collect_in_id_order(model.score(docs), "score")
    assert scores == [predict_scores(model, [text or ""])[0] for text in texts]
    assert 0 <= min(scores) and max(scores[:-1]) < 0.3 <= scores[-1] <= 1
    assert collect_in_id_order(model.drop_toxic(docs, 0.3), "score") == ["mine"] * (
        len(texts) - 1
    )
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([0, None], 0), ([1], 1), ([0, 1], 0)]
)
def test_score_is_constant_with_insufficient_training_data(spark, labels, score):
    docs = documents(spark, ["ka lo", None])
    model = fit_toxicity(docs, make_labels_df(spark, "toxic", labels))
    assert collect_in_id_order(model.score(docs), "score") == [score, score]
