"""Data preparation plans: cleaning, encoding, splitting, weighting and model input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.features.application import clean_applications
from creditloom.features.assembly import (
    build_baseline_inputs,
    get_feature_names,
    build_risk_inputs,
)
from creditloom.features.store import summarise_history
from creditloom.jobs.installments import load_or_compute_features
from creditloom.models.boosting import BASELINE_MODEL
from creditloom.operators import sampling
from creditloom.operators.encoding import Vocabulary
from creditloom.plans.layout import compact_forms, pack_into_arrays, union_datasets
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY, LABEL, SOURCE_TABLES
from creditloom.sources.scratch import cut_lineage, scratch_folder
from creditloom.sources.tables import Table


def clean_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the training and test applications and add the 24 derived columns."""
    sources = SourceCatalog(spark, data_dir)
    return compact_forms(
        clean_applications(
            union_datasets(lambda dataset: sources[f"application_{dataset}"])
        )
    )


def label_encode_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the label encoding vocabulary on the training applications and save it."""
    vocabulary = Vocabulary.learn(SourceCatalog(spark, data_dir)["application_train"])
    return Table(spark, scratch_folder(spark, "vocabulary")).replace(vocabulary.entries)


def label_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the test set with the training vocabulary and count unseen categories."""
    sources = SourceCatalog(spark, data_dir)
    vocabulary = Vocabulary.learn(sources["application_train"])
    categorical_df = sources["application_test"].select(CLIENT_KEY, *vocabulary.columns)
    return vocabulary.encode(categorical_df, count_unseen=True)


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training application to one of five stratified folds."""
    return sampling.with_folds(_load_labels(spark, data_dir))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training applications 80/20 and attach each split's row count and default rate."""
    split_df = cut_lineage(sampling.with_holdout(_load_labels(spark, data_dir)))
    stats_df = sampling.split_balance(split_df)
    return split_df.join(F.broadcast(stats_df), "split").select(
        CLIENT_KEY, LABEL, *stats_df.columns
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and default rate of the 80/20 train and holdout splits."""
    return sampling.split_balance(sampling.with_holdout(_load_labels(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training application's class weight for the risk and baseline models."""
    labels_df = _load_labels(spark, data_dir)
    return labels_df.selectExpr(
        "*",
        f"{sampling.balanced_weight_expr(*sampling.class_sizes(labels_df))} AS balanced_weight",
        f"{sampling.fixed_weight_expr(BASELINE_MODEL.default_weight)} AS baseline_weight",
    )


def model_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk model's 248 features for every training and test application."""
    sources = SourceCatalog(spark, data_dir).require(SOURCE_TABLES)
    inputs_df = build_risk_inputs(
        union_datasets(lambda dataset: sources[f"application_{dataset}"]),
        Vocabulary.learn(sources["application_train"]),
        summarise_history(sources),
    )
    return pack_into_arrays(
        inputs_df, {"features": get_feature_names(inputs_df, excluding=["dataset"])}
    )


def baseline_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 173 baseline features; column metadata lists their names and the categoricals."""
    sources = SourceCatalog(spark, data_dir)
    inputs_df, levels = build_baseline_inputs(
        sources["application_train"], load_or_compute_features(sources)
    )
    feature_names = get_feature_names(inputs_df)
    metadata = {"names": feature_names, "unordered": levels}
    return pack_into_arrays(inputs_df, {"features": feature_names}).withMetadata(
        "features", metadata
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceCatalog(spark, data_dir)["application_train"].select(CLIENT_KEY, LABEL)
