"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

from collections.abc import Sequence

from creditloom.plans.layout import OTHER_NUMERIC_COLUMNS
from creditloom.sources.schemas import APPLICATION_FORM, CLIENT_KEY

FORM_COLUMNS = [name for name in APPLICATION_FORM if name != CLIENT_KEY]
TEXT_COLUMNS = [name for name in FORM_COLUMNS if APPLICATION_FORM[name] == "string"]
NUMERIC_COLUMNS = [name for name in FORM_COLUMNS if name not in TEXT_COLUMNS]

APPLICATIONS = """
    SELECT 'train' AS dataset, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM application_test"""


def compact_form_sql(exclude: Sequence[str] = ()) -> str:
    """Build a select list of non-key form columns, with secondary numeric columns in one array."""
    array_expr = f"[{', '.join(OTHER_NUMERIC_COLUMNS)}]::DOUBLE[] AS other_numbers"
    select_exprs = (
        array_expr if c in OTHER_NUMERIC_COLUMNS else c
        for c in FORM_COLUMNS
        if c not in exclude
    )
    return ", ".join(dict.fromkeys(select_exprs))


def melt_sql(
    table: str, columns: Sequence[str], sql_type: str, id_columns: str = CLIENT_KEY
) -> str:
    """Build an unpivot query returning ``id_columns``, ``column_name`` and ``value``, keeping nulls."""
    value_exprs = ", ".join(f"{name}::{sql_type}" for name in columns)
    return f"""
        SELECT {id_columns}, unnest({list(columns)}) AS column_name, unnest([{value_exprs}]) AS value
        FROM {table}"""
