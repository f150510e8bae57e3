"""Test the classifiers on the sample tables and the pipeline stages on injected test cases."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

import corpus_pipeline
from creditloom.errors import InputError
from creditloom.llm import queries
from creditloom.llm.rows import materialise_to_parquet
from creditloom.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import index_by_key, read_table, collect_records, write_tables


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label
):
    scores = index_by_key(query(spark, medium_dir), "doc_id")
    labels = read_table(medium_dir, "labels")
    held_out = [scores[doc_id]["held_out"] for doc_id in labels["doc_id"].to_pylist()]
    correct = [
        scores[r["doc_id"]]["predicted"] == r[label]
        for r in collect_records(labels.filter(held_out))
    ]
    assert sum(correct) >= 0.95 * len(correct) > 50

    flipped_labels = pc.if_else(held_out, pc.subtract(1, labels[label]), labels[label])
    input_dir = write_tables(
        tmp_path,
        documents=read_table(medium_dir, "documents")
        .select(["doc_id", "text"])
        .sort_by("text"),
        labels=pa.table({"doc_id": labels["doc_id"], label: flipped_labels}),
    )
    assert index_by_key(query(spark, input_dir), "doc_id") == scores


def test_each_stage_applies_its_transformation(spark, medium_dir, tmp_path):
    # Synthetic test data: a toxic text, near-duplicates, and a fake credential.
    original = prose(Random(1), 4000)
    injected_texts = {
        -1: "Ka lo idiot mi. Tu ves stupid trash. Ab moron.",
        -2: original,
        -3: original.replace("Ka", "KA"),
        -4: original + " ending",
        -5: prose(Random(2), 40) + " password: hunter2hunter2",
    }
    rows = [
        *injected_texts.items(),
        (-5, injected_texts[-5]),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    table = read_table(medium_dir, "documents")
    injected_table = pa.Table.from_pylist(
        [{"doc_id": n, "text": text} for n, text in rows], table.schema
    )
    table = pa.concat_tables([table, injected_table])
    for name in ("score", "size", "fingerprint"):
        table = table.append_column(name, table["lang"])
    input_dir = write_tables(
        tmp_path, documents=table, labels=read_table(medium_dir, "labels")
    )

    results = []
    docs = queries.read_table(spark, input_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == table.column_names
        docs = materialise_to_parquet(stage(spark, docs, input_dir), name)
        results.append(collect_records(docs))
    non_toxic, deduplicated, redacted, mixed, _ = (
        Counter(r["doc_id"] for r in records) for records in results
    )

    labels = collect_records(read_table(medium_dir, "labels"))
    assert sum(bool(non_toxic[r["doc_id"]]) != r["toxic"] for r in labels) > 0.95 * len(
        labels
    )
    assert [non_toxic[doc_id] for doc_id in injected_texts] == [0, 1, 1, 1, 2]
    assert [deduplicated[doc_id] for doc_id in injected_texts] == [0, 0, 0, 1, 1]
    assert (
        deduplicated.total()
        == len({row["text"] for row in results[1]})
        > 0.85 * non_toxic.total()
    )
    assert redacted == deduplicated
    (redacted_row,) = (row for row in results[2] if row["doc_id"] == -5)
    assert redacted_row["text"].endswith(" [REDACTED]") and redacted_row[
        "n_chars"
    ] == len(redacted_row["text"])
    assert set(mixed) <= set(redacted) and 1.3 < mixed.total() / redacted.total() < 1.7
    assert (
        Counter(chunk["doc_id"] for chunk in results[4] if chunk["start"] == 0) == mixed
    )


def test_empty_tables_produce_no_chunks(spark, small_dir, tmp_path):
    empty_tables = {
        name: read_table(small_dir, name)[:0] for name in ("documents", "labels")
    }
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, **empty_tables)).collect()
        == []
    )


def test_documents_without_secrets_are_unchanged(spark):
    rows = [(1, None, 0), (2, "ka lo", None), (3, "ka lo", 99)]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    assert sorted(corpus_pipeline.remove_secrets(spark, docs, "").collect()) == rows


def test_interrupted_run_resumes_from_checkpoint(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def enable_only_stages(names: list[str]) -> None:
        patched_stages = [
            (name, stage if name in names else interrupt)
            for name, stage in stages.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)

    stages = dict(corpus_pipeline.STAGES)
    output_dir = str(tmp_path)
    enable_only_stages(list(stages)[:3])
    with pytest.raises(InterruptedError):
        corpus_pipeline.build(spark, small_dir, output_dir)
    enable_only_stages(list(stages)[3:])
    chunks = corpus_pipeline.build(spark, small_dir, output_dir)

    counts = dict(corpus_pipeline.row_counts(spark, output_dir).collect())
    assert list(counts) == list(stages)
    assert (
        chunks.filter("start = 0").count()
        == counts["source_mixing"]
        > counts["secret_scans"]
    )
    with pytest.raises(InputError, match="other input tables"):
        corpus_pipeline.build(spark, medium_dir, output_dir)
