"""Tests that operators with shuffles return identical rows after executor loss."""

import pytest

from creditloom.llm import queries
from tests.losses import run_with_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.balanced_shards,
        queries.source_mix,
        queries.inner_product_neighbours,
        queries.simhash_components,
        queries.sequence_packing,
        queries.toxicity_scores,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, like_a_cluster, small_dir, query
):
    def collect_rows() -> list[str]:
        return sorted(map(repr, query(spark, small_dir).collect()))

    assert run_with_executor_loss(spark, collect_rows) == collect_rows() != []
