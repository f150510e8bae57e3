"""Size-limited, stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.rows import column, materialise_to_parquet
from creditloom.llm.tasks import clean_text_column
from creditloom.operators.frames import aggregate_by, union_all, ensure_min_parallelism
from creditloom.operators.ordering import first_row_per_key

_UNANIMOUS_LABEL_AGG = {"label": "IF(min(label) = max(label), min(label), NULL)"}


@dataclass(frozen=True)
class SampleLimits:
    """Per-class row and byte limits. The text that crosses the byte limit is still included."""

    rows_per_class: int
    bytes_per_class: int


@dataclass(frozen=True)
class Sample:
    """Deduplicated full texts, with columns ``text``, ``label`` and ``draw`` (the text's hash).

    Classes are sampled separately, so ``positive_share`` records the class balance before sampling.
    """

    texts: DataFrame
    class_sizes: tuple[int, int]
    positive_share: float

    def only_label(self, if_none: int) -> int | None:
        """Return the only label present, ``if_none`` if empty, or None if both classes occur."""
        n_negative, n_positive = self.class_sizes
        if n_negative and n_positive:
            return None
        return int(n_positive > 0) if n_negative or n_positive else if_none


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    limits: SampleLimits,
    text_column: str,
    id_column: str,
) -> Sample:
    """Deterministically sample the documents labelled 0 or 1 in ``labels``.

    Null ids, other label values, and ids or texts with conflicting labels are dropped. Texts are
    deduplicated, and an id with several texts contributes only one of them.
    """
    docs = docs.select(
        column(id_column).alias("id"), clean_text_column(text_column).alias("text")
    )
    doc_labels = labels.select(
        column(id_column).alias("id"), column(label_column).cast("int").alias("label")
    )
    doc_labels = aggregate_by(
        doc_labels.filter("label IN (0, 1)"), ["id"], _UNANIMOUS_LABEL_AGG
    ).dropna()
    doc_labels = materialise_to_parquet(
        doc_labels.join(docs.select("id").distinct(), "id"), "labels"
    )
    label_counts = {0: 0, 1: 0, **dict(doc_labels.groupBy("label").count().collect())}

    # Downsample to about twice the limit first, so the exact top-N merges only a few rows per task.
    sampled_labels = union_all(
        doc_labels.filter(F.col("label") == label)
        .filter(F.pmod(F.hash("id"), max(n, 1)) < 2 * limits.rows_per_class)
        .orderBy(F.xxhash64("id"), "id")
        .limit(limits.rows_per_class)
        for label, n in label_counts.items()
    )
    sampled_docs = first_row_per_key(
        docs.join(F.broadcast(sampled_labels), "id"), ["id"], "text"
    )
    deduped_docs = aggregate_by(sampled_docs, ["text"], _UNANIMOUS_LABEL_AGG).dropna()
    texts = materialise_to_parquet(
        deduped_docs.withColumn("draw", F.xxhash64("text")), "sample"
    )

    class_sizes = [0, 0]
    class_bytes = [0, 0]
    max_hash = [0, 0]
    sizes = texts.select("draw", "label", F.octet_length("text")).collect()
    for text_hash, label, size in sorted(sizes):
        if class_bytes[label] < limits.bytes_per_class:
            class_sizes[label] += 1
            class_bytes[label] += size
            max_hash[label] = text_hash
    capped_texts = texts.filter(f"draw <= IF(label = 0, {max_hash[0]}, {max_hash[1]})")
    positive_share = label_counts[1] / max(label_counts[0] + label_counts[1], 1)
    return Sample(
        ensure_min_parallelism(capped_texts), tuple(class_sizes), positive_share
    )
