"""Tests that source mixing meets its targets, keeps proportions throughout and is deterministic."""

from collections import Counter
from random import Random

import pytest

from creditloom.llm.mixing import mix_sources
from creditloom.llm.queries import build_default_mix
from creditloom.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import collect_records

DOC_SCHEMA = "doc_id bigint, text string, source string"
# Document count per source, in code point order with null last.
SOURCES = {"": 30, "B": 200, "a": 600, "Ｚ": 300, "🚚": 10, None: 400}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    sources = [source for source, n in SOURCES.items() for _ in range(n)]
    regular_rows = [
        (n, "w " * rng.randint(1, 30), source) for n, source in enumerate(sources)
    ]
    return [
        *regular_rows,
        *((-1 - n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return build_default_mix(
        with_conflicting_columns(
            create_local_df(spark, rows, DOC_SCHEMA), "size row _row _facts"
        )
    )


def redistributed_targets(sizes: dict) -> dict:
    weights, capped = dict(zip(SOURCES, (3, 1, 2) * 2)), {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if rate * uncapped[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: rate * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_each_source_is_within_one_document_of_redistributed_target(mix, rows):
    sizes = Counter()
    sampled_sizes = Counter()
    allocations = collect_records(mix.accounts())
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistributed_targets(sizes)
    assert len(allocations) == len(rows)
    for row in allocations:
        assert (row["size"], row["_row"]) == (len(split_words(row["text"])), "mine")
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]], rel=1e-12)
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
    assert all(abs(sampled_sizes[source] - targets[source]) < 30 for source in SOURCES)
    assert 0 <= 1.5 * sizes.total() - sampled_sizes.total() < 30


def test_sources_are_interleaved_in_target_proportions(mix):
    allocations = collect_records(mix.accounts())
    ordered_docs = collect_records(mix.documents())
    targets = {row["source"]: row["target"] for row in allocations}
    cumulative_words = Counter()
    finish_times = []
    for row in ordered_docs:
        cumulative_words[row["source"]] += len(split_words(row["text"]))
        finish_times.append(cumulative_words[row["source"]] / targets[row["source"]])
    assert finish_times == sorted(finish_times)
    expected_counts = {
        row["doc_id"]: row["taken"] // row["size"]
        for row in allocations
        if row["taken"]
    }
    assert Counter(row["doc_id"] for row in ordered_docs) == expected_counts


def test_mix_is_independent_of_row_order_and_partitioning(
    spark, like_a_cluster, mix, rows
):
    repartitioned_mix = build_default_mix(
        create_local_df(spark, reversed(rows), DOC_SCHEMA).repartition(5)
    )
    assert [r.doc_id for r in repartitioned_mix.documents().collect()] == [
        r.doc_id for r in mix.documents().collect()
    ]


def test_keeps_duplicate_rows_and_excludes_unweighted_sources(spark):
    rows = (
        [(1, "a b", "x")] * 50 + [(None, "a b", "x")] * 50 + [(2, "w " * 200_000, "y")]
    )
    weights_df = create_local_df(
        spark, [("x", 1), ("y", None), ("z", 5)], "source string, weight int"
    )
    mix = mix_sources(
        create_local_df(spark, rows, DOC_SCHEMA),
        weights_df,
        budget_share=60.5 / 200_200,
    )
    assert [row.source for row in mix.documents().collect()] == ["x"] * 30
    assert Counter(row.taken for row in mix.accounts().collect()) == {0: 71, 2: 30}


@pytest.mark.parametrize("wordless", [[], [(1, None, None), (2, "", "x")]])
def test_corpus_without_words_produces_empty_mix(spark, wordless):
    mix = build_default_mix(create_local_df(spark, wordless, DOC_SCHEMA))
    assert mix.documents().collect() == []
    assert mix.accounts().select("target", "taken").collect() == [(0.0, 0)] * len(
        wordless
    )
