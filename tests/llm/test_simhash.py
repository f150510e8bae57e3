"""Test SimHash fingerprints, edges and connected components against brute-force references."""

from itertools import product
from random import Random

import numpy as np
import pytest
import xxhash

from creditloom.llm import pigeonhole
from creditloom.llm.components import find_component_roots
from creditloom.llm.queries import simhash_components
from creditloom.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    cluster_near_duplicates,
)
from creditloom.llm.texts import Texts
from creditloom.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    make_docs_df,
    split_words,
)
from tests.support import read_table


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(values: np.ndarray, max_distance: int) -> np.ndarray:
    return np.argwhere(
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )


def make_skewed_fingerprints() -> np.ndarray:
    """Generate random walks flipping 1-4 bits per step. The low 24 bits start as all 0s or all 1s."""
    rng, values = Random(1), set()
    for _ in range(400):
        value = rng.getrandbits(40) << 24 | rng.choice((0, 2**24 - 1))
        for _ in range(6):
            values.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    return np.array(sorted(values), np.uint64).view(np.int64)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(width):
    texts = [*EDGE_CASE_TEXTS[1:], "a b c d", "a a a a a a", prose(Random(1), 3000)]
    actual = fingerprints(width, Texts.of(texts)).to_numpy().view(np.uint64)
    assert actual.tolist() == [reference_fingerprint(text, width) for text in texts]
    assert fingerprints(width, Texts.of(["", ""])).to_pylist() == [0, 0]


def test_threshold_allocation_minimises_cost_among_exact_allocations():
    costs = np.random.default_rng(1).random((3, 6, 200)).cumsum(axis=1)
    exact_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for query_costs, thresholds in zip(
        costs.transpose(2, 0, 1), pigeonhole.allocate_thresholds(costs).T
    ):
        assert tuple(thresholds + 1) == min(
            exact_allocations, key=lambda units: query_costs[range(3), units].sum()
        )


def test_correlated_bits_are_grouped_into_a_skipped_partition(spark):
    values = make_skewed_fingerprints()
    df = create_local_df(spark, zip(values.tolist()), "fingerprint bigint")
    partitions = pigeonhole.plan_partitions(df, len(values), 2)
    assert set(partitions[0].bits) <= set(range(24))
    zero_bits = np.zeros((1, 64), np.uint8)
    costs = np.stack(
        [partition.costs(zero_bits, 10 * len(values), 2) for partition in partitions]
    )
    thresholds = pigeonhole.allocate_thresholds(costs)[:, 0]
    assert thresholds[0] == -1 and sorted(thresholds) == [-1, 0, 1]


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_hamming_edges_yield_same_components_as_all_pairs(
    spark, configure, max_distance
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    values = make_skewed_fingerprints()
    df = create_local_df(spark, zip(values.tolist()), "fingerprint bigint")
    edges = pigeonhole.find_hamming_edges(df, max_distance, tile_rows=4).collect()
    all_pairs = values[find_close_pairs(values, max_distance)].tolist()
    nodes = values.tolist()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, all_pairs)


def test_finds_components_of_long_chain_and_large_star_graph(spark):
    chain = Random(2).sample(range(-500, 500), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, n) for n in range(1000, 2500)),
        (-(2**63), 2**63 - 1),
    ]
    roots = dict(
        find_component_roots(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    expected = reference_connected_components(
        [node for edge in edges for node in edge], edges
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_sample_document_components_match_brute_force(spark, small_dir):
    table = read_table(small_dir, "documents")
    ids = table["doc_id"].to_numpy()
    values = np.array(
        [reference_fingerprint(text) for text in table["text"].to_pylist()], np.uint64
    )
    expected = reference_connected_components(
        ids.tolist(), ids[find_close_pairs(values, 2)].tolist()
    )
    assert sorted(simhash_components(spark, small_dir).collect()) == sorted(
        (doc_id, f"{value:016x}", expected[doc_id])
        for doc_id, value in zip(ids, values)
    )


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark, like_a_cluster):
    long_text = prose(Random(3), 200_000)
    short_text = prose(Random(4), 50)
    rows = [
        (5, long_text),
        (4, long_text + " ending"),
        (None, short_text),
        (9, short_text),
        (9, short_text),
        (9, "its own"),
    ]
    rows += [
        (None, "alone"),
        (2, None),
        (3, " "),
        *((n, "COPY me") for n in range(100, 1300)),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "fingerprint component_id _row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        2,
        4,
        9,
        9,
        100,
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_salted_hub_with_largest_id_shares_component_with_its_leaves(
    spark, like_a_cluster
):
    edges = spark.range(3000).selectExpr("id AS a", "1000000L AS b")
    roots = find_component_roots(edges)
    assert dict(roots.collect()) == dict.fromkeys([*range(1, 3000), 1_000_000], 0)


def test_duplicates_with_same_id_are_spread_across_partitions(spark, like_a_cluster):
    components_df = cluster_near_duplicates(
        make_docs_df(spark, [(7, "ka lo mi ren")] * 4000)
    )
    per_task_df = components_df.selectExpr(
        "spark_partition_id() AS task", "component_id"
    )
    counts = per_task_df.groupBy("task", "component_id").count().collect()
    assert {row.component_id for row in counts} == {7}
    assert (
        sum(row["count"] for row in counts)
        == 4000
        > 3 * max(row["count"] for row in counts)
    )
