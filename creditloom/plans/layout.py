"""Compact output layouts for named queries that return very wide tables.

The jobs write one named column per value. The queries pack the less important columns into arrays
to keep the output readable on screen.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.features.application import EXT_SOURCE_COLUMNS
from creditloom.functions.sql import double_array, quote_identifier
from creditloom.operators.frames import union_with_label
from creditloom.sources.schemas import (
    APPLICATION_FORM,
    CLIENT_KEY,
    LABEL,
    REQUIRED_FORM_COLUMNS,
)

DATASETS = ("train", "test")

_KEY_NUMERIC_COLUMNS = (
    *REQUIRED_FORM_COLUMNS,
    *EXT_SOURCE_COLUMNS,
    "days_last_phone_change",
)
OTHER_NUMERIC_COLUMNS = [
    name
    for name, sql_type in APPLICATION_FORM.items()
    if sql_type != "string" and name not in _KEY_NUMERIC_COLUMNS
]


def pack_into_arrays(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each column group with an array of doubles at the position of its first column."""
    column_to_array = {
        column: name for name, columns in column_groups.items() for column in columns
    }
    select_exprs = {}
    for column in df.columns:
        if name := column_to_array.get(column):
            select_exprs[name] = f"{double_array(column_groups[name])} AS {name}"
        else:
            select_exprs[column] = quote_identifier(column)
    return df.selectExpr(*select_exprs.values())


def compact_forms(forms_df: DataFrame) -> DataFrame:
    """Pack the application form's 91 secondary numeric columns into ``other_numbers``."""
    input_columns = set(forms_df.columns)
    return pack_into_arrays(
        forms_df,
        {
            "other_numbers": [
                name for name in OTHER_NUMERIC_COLUMNS if name in input_columns
            ]
        },
    )


def compact_history(df: DataFrame, history: Mapping[str, DataFrame]) -> DataFrame:
    """Pack each history summary's features into an array column named after the summary."""
    return pack_into_arrays(
        df,
        {
            name: summary_df.drop(CLIENT_KEY).columns
            for name, summary_df in history.items()
        },
    )


def union_datasets(
    build_dataset: Callable[[str], DataFrame], datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Union the datasets and add a ``dataset`` column. Rows from ``test`` have a null label."""

    def build_with_label(dataset: str) -> DataFrame:
        df = build_dataset(dataset)
        leading_columns = [name for name in (CLIENT_KEY, LABEL) if name in df.columns]
        label_expr = LABEL if LABEL in leading_columns else f"int(NULL) AS {LABEL}"
        return df.selectExpr(
            CLIENT_KEY, label_expr, f"* EXCEPT ({', '.join(leading_columns)})"
        )

    return union_with_label(
        {dataset: build_with_label(dataset) for dataset in datasets}, "dataset"
    )
