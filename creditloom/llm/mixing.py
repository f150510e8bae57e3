"""Mix sources to target weights using weighted fair queueing.

Each source is read in a shuffled order, which is reused for every epoch. A document's virtual
finish time is its source's cumulative token count, including that document, divided by the source's
target. One global sort by finish time interleaves the sources, so that every contiguous range of
the output has the target proportions. The output is then truncated at the token budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import literal, literals
from creditloom.llm.rows import (
    column,
    with_unique_row_id,
    salted_left_join,
    materialise_to_parquet,
    get_unused_column_name,
    with_struct_fields,
)
from creditloom.operators.ordering import with_running_totals


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Planning shuffles only ids and sizes; the text is joined in afterwards.

    ``queue`` has the ``row``, ``epoch``, ``size`` and ``position`` of each document occurrence.
    """

    docs: DataFrame
    row_id: str
    shuffled: DataFrame
    queue: DataFrame

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, once for each time they are sampled."""
        joined_df, metadata_col = self._with_facts(self.queue, "position")
        return joined_df.orderBy(f"{metadata_col}.position").drop(metadata_col)

    def accounts(self) -> DataFrame:
        """Return every input row with ``size``, ``source_size``, ``target`` and tokens ``taken``."""
        sampled_tokens = self.queue.groupBy("row").agg(F.sum("size").alias("taken"))
        usage_df = self.shuffled.join(sampled_tokens, "row", "left").fillna(
            {"taken": 0}
        )
        joined_df, metadata_col = self._with_facts(
            usage_df, "size", "source_size", "target", "taken"
        )
        return with_struct_fields(joined_df, F.col(metadata_col)).drop(metadata_col)

    def _with_facts(self, df: DataFrame, *cols: str) -> tuple[DataFrame, str]:
        metadata_col = get_unused_column_name(self.docs, "facts")
        metadata_df = df.select(
            F.col("row").alias(self.row_id), F.struct(*cols).alias(metadata_col)
        )
        return self.docs.join(metadata_df, self.row_id).drop(self.row_id), metadata_col


def word_count(text_column: str = "text") -> Column:
    """Count words separated by ASCII whitespace (space, and tab through carriage return)."""
    return F.regexp_count(column(text_column), F.lit(r"[^\x20\x09-\x0D]+"))


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(column(source_column).alias("source")).distinct()
    keyed_df = sources.select("source", _source_key("source"), F.lit(1).alias("n"))
    return with_running_totals(keyed_df, [], "source_key", ["n"]).selectExpr(
        "source",
        f"array({literals(map(float, weights))})[n_before % {len(weights)}] AS weight",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    source_column: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most ``budget_share`` times the corpus size, measured in words by default.

    ``weights`` has the columns ``source`` and ``weight``. The budget is allocated by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed.
    Documents are never split, so a source misses its target by less than one of its documents. The
    mix is deterministic for the same rows and seed; ties in finish time are broken by source.

    Null is treated as a regular source. Sources without a positive weight are excluded, as are null
    or empty texts. Rows with null or duplicate ids are treated as distinct documents. Empty input
    produces an empty mix, and output columns overwrite input columns of the same name.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and there must be at least one epoch."
        )
    docs, row_id = with_unique_row_id(docs, id_column)
    sized_docs = docs.select(
        F.col(row_id).alias("row"),
        _source_key(source_column),
        F.greatest(
            (word_count() if size is None else size).cast("bigint"), F.lit(0)
        ).alias("size"),
        F.xxhash64(column(id_column), F.lit(seed)).alias("draw"),
    )
    sizes = materialise_to_parquet(sized_docs, "document-sizes").withColumn(
        "draw", F.struct("draw", "size", "row")
    )
    targets, budget = _compute_source_targets(sizes, weights, budget_share, max_epochs)
    offsets_df = with_running_totals(sizes, ["source_key"], "draw", ["size"]).drop(
        "draw", "size_total"
    )
    shuffled_df = salted_left_join(
        materialise_to_parquet(offsets_df, "shuffled-sources"),
        targets,
        "source_key",
        "row",
    )

    # Enqueue each source's documents until their cumulative size reaches its target.
    start_offset = "epoch * source_size + size_before"
    candidates = (
        shuffled_df.selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .filter(f"size > 0 AND {start_offset} < target")
        .selectExpr(
            *("row", "epoch", "size", "1 AS n"),
            f"struct(({start_offset} + size) / target AS finish, source_key, {start_offset} AS start) AS turn",
        )
    )
    queue = (
        with_running_totals(candidates, [], "turn", ["size", "n"])
        .filter(f"size_before + size <= {literal(budget)}")
        .selectExpr("row", "epoch", "size", "n_before AS position")
    )
    return MixPlan(
        docs, row_id, shuffled_df, materialise_to_parquet(queue, "mix-queue")
    )


def _source_key(source_column: str) -> Column:
    """Return a non-null string key that preserves the source sort order, with nulls last."""
    key = F.concat(F.lit("0"), column(source_column).cast("string"))
    return F.coalesce(key, F.lit("1")).alias("source_key")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's size and target, along with the total budget.

    Sources are exhausted in order of capacity / weight. Assuming exactly the first k are exhausted
    gives a rate of tokens per unit weight for the rest; the true rate is the maximum over all k.
    """
    weights_by_source = weights.filter("weight > 0").groupBy(_source_key("source"))
    sources = materialise_to_parquet(
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.max("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .withColumn("capacity", F.col("source_size") * max_epochs),
        "source-sizes",
    )
    budget = float(budget_share) * (
        sources.select(F.sum("source_size")).first()[0] or 0
    )
    weighted_sources = sources.dropna().withColumn(
        "turn", F.expr("struct(capacity / weight, source_key)")
    )
    max_rate_df = with_running_totals(
        weighted_sources, [], "turn", ["capacity", "weight"]
    ).selectExpr(
        f"max(try_divide({literal(budget)} - capacity_before, weight_total - weight_before))"
    )
    target = f"least(capacity, coalesce(weight, 0) * {literal(max_rate_df.first()[0] or 0.0)})"
    return (
        sources.selectExpr("source_key", "source_size", f"double({target}) AS target"),
        budget,
    )
