"""Model input tables with one row per application and one named column per feature."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.features.application import EXT_SOURCE_COLUMNS, clean_applications
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.frames import with_sql_columns
from creditloom.operators.joins import join_one_to_one, look_up
from creditloom.sources.catalog import require_columns
from creditloom.sources.schemas import CLIENT_KEY, LABEL, REQUIRED_FORM_COLUMNS


def get_feature_names(inputs: DataFrame, excluding: Sequence[str] = ()) -> list[str]:
    """Return the column names in order, omitting the client key, the label and ``excluding``."""
    return [
        name for name in inputs.columns if name not in (CLIENT_KEY, LABEL, *excluding)
    ]


def build_risk_inputs(
    applications: DataFrame,
    vocabulary: Vocabulary,
    history_features: Mapping[str, DataFrame],
    n_partitions: int | None = None,
) -> DataFrame:
    """Build the risk model's 248 features from a table with one application per client."""
    encoded = vocabulary.encode(clean_applications(applications))
    return join_one_to_one(encoded, history_features, CLIENT_KEY, n_partitions)


def build_scoring_inputs(
    batch: DataFrame,
    vocabulary: Vocabulary,
    history_features: Mapping[str, DataFrame],
    row_id_cols: Sequence[str],
) -> DataFrame:
    """Like ``build_risk_inputs``, allowing missing optional columns and duplicate or null keys."""
    existing_cols = set(
        require_columns(batch, REQUIRED_FORM_COLUMNS, "The batch").columns
    )
    null_defaults = {
        **dict.fromkeys(EXT_SOURCE_COLUMNS, "double(NULL)"),
        **dict.fromkeys(vocabulary.columns, "string(NULL)"),
    }
    conformed = with_sql_columns(
        batch,
        {
            name: expr
            for name, expr in null_defaults.items()
            if name not in existing_cols
        },
    )
    # History features must come from the feature store, so drop any supplied in the batch.
    history_cols = {
        name for summary in history_features.values() for name in summary.columns
    } - {CLIENT_KEY}
    encoded = vocabulary.encode(
        clean_applications(conformed.drop(*existing_cols & history_cols)), row_id_cols
    )
    return look_up(encoded, history_features, CLIENT_KEY, row_id_cols)


def join_installment_features(
    applications: DataFrame,
    installment_features: DataFrame,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join each client's installment features to the raw applications."""
    tables = {"installment_features": installment_features}
    return join_one_to_one(applications, tables, CLIENT_KEY, n_partitions)


def build_baseline_inputs(
    applications: DataFrame,
    installment_features: DataFrame,
    n_partitions: int | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Return the baseline's 173 features and the cardinality of each categorical feature.

    Applications are not cleaned. Categorical columns are label-encoded, with nulls preserved.
    """
    vocabulary = Vocabulary.learn(applications, null_category=None)
    inputs = join_installment_features(
        vocabulary.encode(applications), installment_features, n_partitions
    )
    return inputs, vocabulary.sizes
