"""Tests that models produce identical scores after a save/load round trip."""

import pytest

from creditloom.errors import InputError, ArtifactNotFoundError
from creditloom.llm.ngrams import NgramClassifier
from creditloom.llm.quality_classifier import fit_quality_classifier
from creditloom.llm.quality_rules import fit_quality_regression
from creditloom.llm.queries import read_table
from creditloom.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    make_labels_df,
)


@pytest.mark.parametrize(
    "fit", [fit_toxicity, fit_quality_classifier, fit_quality_regression]
)
def test_save_load_round_trip_preserves_scores(spark, small_dir, tmp_path, fit):
    docs_df = read_table(spark, small_dir, "documents")
    path = str(tmp_path / "model")
    model = fit(docs_df, read_table(spark, small_dir, "labels"))
    model.save(spark, path)
    scores = collect_in_id_order(type(model).load(spark, path).score(docs_df), "score")
    assert scores == collect_in_id_order(model.score(docs_df), "score")
    assert min(scores) < 0.3 < max(scores)


def test_constant_model_round_trips_and_invalid_save_or_load_raises(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    path = str(tmp_path / "model")
    model = fit_toxicity(docs_df, make_labels_df(spark, "toxic", []))
    with pytest.raises(ArtifactNotFoundError):
        ToxicityModel.load(spark, path)
    model.save(spark, path)
    assert set(
        collect_in_id_order(ToxicityModel.load(spark, path).score(docs_df), "score")
    ) == {0}
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    with pytest.raises(InputError, match="toxicity"):
        NgramClassifier.load(spark, path)
