"""DuckDB reference SQL for the exact data profiles and data quality audits."""

from creditloom.plans.data_quality import CLIENT_TABLES, CONTRACT_TABLES, DATED_HISTORY
from creditloom.plans.history_sql import INSTALLMENT_FEATURES, SUMMARIES
from creditloom.plans.layout_sql import APPLICATIONS, NUMERIC_COLUMNS, melt_sql
from creditloom.sources.schemas import SCHEMAS, SOURCE_TABLES

_TABLE_SIZES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, {len(SCHEMAS[table].types)} AS n_columns,
           n_rows * n_columns - {" - ".join(f"count({name})" for name in SCHEMAS[table].types)}
               AS null_cells
    FROM {table}""" for table in SOURCE_TABLES)

TABLE_NULL_PROFILE = f"""
    SELECT *, CASE WHEN n_rows = 0 THEN 0 ELSE 100 * null_cells / (n_rows * n_columns) END
                  AS null_pct,
           CASE WHEN null_pct >= 20 THEN 'high' WHEN null_pct >= 5 THEN 'medium'
                WHEN null_pct > 0 THEN 'low' ELSE 'none' END AS severity
    FROM ({_TABLE_SIZES})"""

NUMERIC_COLUMN_PROFILE = f"""
    WITH columns AS (
        SELECT column_name, count(sk_id_curr) - count(value) AS n_null, count(value) AS n_values,
               avg(value) AS mean_value, stddev_samp(value) AS std_value,
               list(value ORDER BY value NULLS LAST) AS sorted
        FROM unnest({NUMERIC_COLUMNS}) names(column_name)
        LEFT JOIN ({melt_sql("application_train", NUMERIC_COLUMNS, "DOUBLE")}) USING (column_name)
        GROUP BY column_name),
    quartiles AS (
        SELECT *, sorted[1] AS min_value,
               sorted[ceil(n_values * 0.25)::INT] AS q1,
               sorted[ceil(n_values * 0.5)::INT] AS q2,
               sorted[ceil(n_values * 0.75)::INT] AS q3,
               sorted[n_values] AS max_value
        FROM columns)
    SELECT * EXCLUDE (sorted),
           len([v FOR v IN sorted IF v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)])
               AS n_outliers
    FROM quartiles"""

CLASS_DISTRIBUTION = """
    SELECT target, count(*) AS n_rows,
           100 * count(*) / (SELECT count(*) FROM application_train) AS pct,
           (SELECT sum(1 - target) / nullif(sum(target), 0) FROM application_train)
               AS imbalance_ratio
    FROM application_train GROUP BY target"""

FEATURE_COVERAGE = f"""
    WITH merged AS MATERIALIZED (
        FROM application_train LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr))
    """ + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, count(*) - count({feature}) AS n_null,
           100 * n_null / nullif(count(*), 0) AS null_pct
    FROM merged"""
    for feature in (
        "instalment_count",
        "dpd_mean",
        "dpd_max",
        "late_days_mean_last_90d",
        "underpayment_sum_last_90d",
    )
)


def _narrow_type_sql(table: str, column: str, sql_type: str) -> str:
    select_prefix = f"SELECT '{table}' AS table_name, '{column}' AS column_name"
    if sql_type == "double":
        return f"{select_prefix}, NULL, NULL, 'float'"
    return f"""
        {select_prefix}, min({column})::BIGINT AS min_value, max({column})::BIGINT AS max_value,
        CASE WHEN min_value IS NULL THEN '{sql_type}'
             WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
             WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
             WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
             ELSE 'bigint' END AS narrow_type
        FROM {table}"""


NARROW_TYPES = " UNION ALL ".join(
    _narrow_type_sql(table, column, sql_type)
    for table in SOURCE_TABLES
    for column, sql_type in SCHEMAS[table].types.items()
    if sql_type in ("int", "bigint", "double")
)

_JOIN_CANDIDATES = {
    **{table: table for table in CLIENT_TABLES},
    **{f"{prefix}_agg": f"({summary})" for prefix, summary in SUMMARIES.items()},
}

GRAIN_CHECK = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS rows_before,
           count(*) FILTER (n > 0) AS n_matched, count(*) FILTER (n > 1) AS n_multiplied,
           coalesce(sum(joined), 0)::BIGINT AS rows_after, rows_after = rows_before AS passed
    FROM (SELECT count(c.sk_id_curr) AS n, count(*) AS joined
          FROM application_train a LEFT JOIN {candidate} c ON a.sk_id_curr = c.sk_id_curr
          GROUP BY a.sk_id_curr)""" for name, candidate in _JOIN_CANDIDATES.items())

ORPHAN_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{key}' AS key_column,
           count(*) AS n_rows, count(DISTINCT {key}) AS n_keys,
           count(*) FILTER (orphan) AS orphan_rows,
           count(DISTINCT {key}) FILTER (orphan) AS orphan_keys,
           coalesce(max(siblings), 0) AS max_rows_per_key
    FROM (SELECT {key}, {key} NOT IN (SELECT {key} FROM {parent}) AS orphan,
                 count(*) OVER (PARTITION BY {key}) AS siblings
          FROM {child})"""
    for parent, key, children in (
        (f"({APPLICATIONS})", "sk_id_curr", CLIENT_TABLES),
        ("bureau", "sk_id_bureau", ["bureau_balance"]),
        ("previous_application", "sk_id_prev", CONTRACT_TABLES),
    )
    for child in children
)

LEAKAGE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) FILTER ({column} < 0) AS n_past,
           count(*) FILTER ({column} >= 0) AS n_leaking,
           count(*) - count({column}) AS n_undated,
           count(DISTINCT {account_key}) FILTER ({column} >= 0) AS leaking_accounts,
           max({column})::DOUBLE AS max_offset
    FROM {table}""" for table, column, account_key in DATED_HISTORY)
