"""Audit reports built by running the corpus operators on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Reports contain counts and
checksums instead of raw text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from creditloom.llm.neighbours import find_nearest_neighbours
from creditloom.llm.packing import pack_sequences, explode_pieces
from creditloom.llm.quality_classifier import fit_quality_classifier
from creditloom.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    fit_quality_regression,
)
from creditloom.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, find_secrets
from creditloom.llm.sharding import assign_shards
from creditloom.llm.simhash import cluster_near_duplicates
from creditloom.llm.toxicity import ToxicityModel, fit_toxicity
from creditloom.llm.url_filter import ALLOW, BLOCK, extract_host, apply_url_rules
from creditloom.operators.frames import create_local_df, ensure_min_parallelism

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# A host is blocklisted if its name contains any of these words.
BLOCKED_HOST_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

SCORE_THRESHOLD = 0.3
# (fold, n_folds): documents with crc32(doc_id) % n_folds == fold are excluded from training.
TOXICITY_HOLDOUT = (2, 4)
QUALITY_HOLDOUT = (0, 5)

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

QUERY_SAMPLE_INTERVAL = 20
N_NEIGHBOURS = 20

SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to the host blocklist."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    hosts = pages.select(extract_host("url").alias("host"))
    blocklist = hosts.filter(
        F.col("host").rlike(rf"\b({'|'.join(BLOCKED_HOST_WORDS)})\b")
    )
    verdicts = apply_url_rules(pages, rules, blocklist.distinct())
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocklisted")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(
        ~_is_held_out(*TOXICITY_HOLDOUT)
    )
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% from training."""
    return _predict_documents(
        spark, folder, train_toxicity_model(spark, folder).score, TOXICITY_HOLDOUT
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts adjacent."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(content).cast("bigint") + RECORD_OVERHEAD_BYTES
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs, N_SHARDS, F.xxhash64(content), size).select(
        "doc_id",
        size.alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, counts by kind and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_spans(RANDOM_KIND)).cast("bigint").alias("n_random"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% from training."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out(*QUALITY_HOLDOUT))
    classifier = fit_quality_classifier(read_table(spark, folder, "documents"), labels)
    return _predict_documents(spark, folder, classifier.score, QUALITY_HOLDOUT)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word and repetition counts, and whether it passes all thresholds."""
    model = fit_quality_regression(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    verdicts = apply_quality_rules(_read_documents(spark, folder), model)
    return verdicts.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "probability"
    )


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a source mix of 1.5 times the corpus size, using each document at most twice."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    return mix_sources(docs, weights, MIX_BUDGET_SHARE, MAX_EPOCHS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the word count sampled from each document, with its source's size and target."""
    allocations = build_default_mix(read_table(spark, folder, "documents")).accounts()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def inner_product_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours among all vectors, using every 20th vector as a query."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(vectors, queries, N_NEIGHBOURS)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(_read_documents(spark, folder))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and their checksum."""
    return explode_pieces(pack_sequences(docs, SEQUENCE_TOKENS)).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document piece in the packed 1,024-token sequences."""
    return build_packed_pieces(_read_documents(spark, folder)).drop("ids")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _is_held_out(fold: int, n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _predict_documents(
    spark: SparkSession,
    folder: str,
    score_fn: Callable[[DataFrame], DataFrame],
    holdout: tuple[int, int],
) -> DataFrame:
    return score_fn(_read_documents(spark, folder)).select(
        "doc_id",
        _is_held_out(*holdout).alias("held_out"),
        "score",
        (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted"),
    )
