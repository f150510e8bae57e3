"""Model comparisons on a shared holdout set. Small candidates are fitted concurrently."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise, product

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame

from creditloom.features.assembly import get_feature_names
from creditloom.features.store import HISTORY_PREFIXES, get_history_prefix
from creditloom.models.boosting import (
    BoostingSettings,
    FitResult,
    fit_boosted_trees,
    get_fit_parallelism,
)
from creditloom.models.vectors import (
    VECTOR_COL,
    repartition_deterministically,
    vector_features,
    vectorise,
)
from creditloom.operators.frames import create_local_df
from creditloom.operators.sampling import SEED, with_holdout
from creditloom.parallel import map_concurrently
from creditloom.sources.schemas import CLIENT_KEY, LABEL
from creditloom.sources.scratch import cut_lineage

TRAIN = "split = 'train'"
HOLDOUT = "split = 'holdout'"


def build_holdout_examples(
    applications_df: DataFrame,
    inputs: DataFrame,
    unordered: Mapping[str, int] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return client key, label, feature vector and ``split``, checkpointed for reuse across fits.

    ``inputs`` is the modelling table for the applications. The split needs only their labels.
    """
    splits_df = with_holdout(applications_df.select(CLIENT_KEY, LABEL), seed=seed).drop(
        LABEL
    )
    vectors_df = vectorise(
        inputs, get_feature_names(inputs), [CLIENT_KEY, LABEL], unordered
    )
    return cut_lineage(
        repartition_deterministically(
            vectors_df.join(splits_df, CLIENT_KEY), applications_df.count()
        )
    )


def fit_on_holdout(
    examples: DataFrame, settings: BoostingSettings, expected_rounds: int | None = None
) -> FitResult:
    """Fit on the train split of ``build_holdout_examples``, with early stopping on the holdout."""
    train_df = examples.filter(TRAIN)
    holdout_df = examples.filter(HOLDOUT)
    return fit_boosted_trees(train_df, holdout_df, settings, expected_rounds)


def search_hyperparameters(
    examples: DataFrame,
    settings: BoostingSettings,
    learning_rates: Sequence[float] = (0.03, 0.05),
    leaf_counts: Sequence[int] = (31, 63),
) -> DataFrame:
    """Run a grid search over learning rate and leaf count, returning one row per candidate.

    The first candidate with the highest AUC is marked ``is_best``. If a fit can exceed its initial
    budget of boosting rounds, candidates with the same leaf count run sequentially so that each
    result can be used to estimate the next budget.
    """
    candidates = [
        replace(settings, learning_rate=rate, n_leaves=n_leaves)
        for rate, n_leaves in product(learning_rates, leaf_counts)
    ]
    if settings.first_budget() < settings.max_rounds:
        groups = [
            tuple(c for c in candidates if c.n_leaves == n_leaves)
            for n_leaves in leaf_counts
        ]
    else:
        groups = [(candidate,) for candidate in candidates]
    fit_group = partial(_fit_by_descending_learning_rate, examples)
    fits_by_group = map_concurrently(
        examples.sparkSession, fit_group, groups, get_fit_parallelism(examples)
    )
    merged_fits = ChainMap(*fits_by_group.values())
    fits = {candidate: merged_fits[candidate] for candidate in candidates}
    best_candidate = max(fits, key=lambda candidate: fits[candidate].holdout_auc or 0.0)
    rows = (
        (
            candidate_id,
            c.learning_rate,
            c.n_leaves,
            fit.best_round,
            fit.holdout_auc,
            c == best_candidate,
        )
        for candidate_id, (c, fit) in enumerate(fits.items(), 1)
    )
    return create_local_df(
        examples.sparkSession,
        rows,
        "candidate int, learning_rate double, n_leaves int, best_round int,"
        " holdout_auc double, is_best boolean",
    )


def _fit_by_descending_learning_rate(
    examples: DataFrame, candidates: Sequence[BoostingSettings]
) -> dict[BoostingSettings, FitResult]:
    """Fit candidates by descending learning rate. Halving the rate roughly doubles the rounds."""
    sorted_candidates = sorted(
        candidates, key=lambda candidate: -candidate.learning_rate
    )
    fits = {sorted_candidates[0]: fit_on_holdout(examples, sorted_candidates[0])}
    for previous, current in pairwise(sorted_candidates):
        expected_rounds = (
            len(fits[previous].holdout_aucs)
            * previous.learning_rate
            / current.learning_rate
        )
        fits[current] = fit_on_holdout(examples, current, round(expected_rounds))
    return fits


def ablate_history(examples: DataFrame, settings: BoostingSettings) -> DataFrame:
    """Compare holdout AUC for application features alone, with each history group, and with all."""
    prefixes = [get_history_prefix(name) for name in vector_features(examples)]
    feature_sets = {
        "application": (),
        **{p: (p,) for p in HISTORY_PREFIXES},
        "all": HISTORY_PREFIXES,
    }
    feature_indices = {
        name: [
            index
            for index, prefix in enumerate(prefixes)
            if prefix in (None, *history_prefixes)
        ]
        for name, history_prefixes in feature_sets.items()
    }

    def compute_holdout_auc(feature_set: str) -> float | None:
        slicer = VectorSlicer(
            inputCol="whole", outputCol=VECTOR_COL, indices=feature_indices[feature_set]
        )
        sliced_df = slicer.transform(examples.withColumnRenamed(VECTOR_COL, "whole"))
        return fit_on_holdout(sliced_df, settings).holdout_auc

    aucs = map_concurrently(
        examples.sparkSession,
        compute_holdout_auc,
        feature_indices,
        get_fit_parallelism(examples),
    )
    baseline_auc = aucs["application"]
    n_holdout = examples.filter(HOLDOUT).count()
    rows = (
        (
            name,
            len(feature_indices[name]),
            n_holdout,
            auc,
            None if auc is None else auc - baseline_auc,
        )
        for name, auc in aucs.items()
    )
    return create_local_df(
        examples.sparkSession,
        rows,
        "feature_set string, n_features int, n_holdout bigint, holdout_auc double, auc_gain double",
    )
