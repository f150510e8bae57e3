"""Helpers to materialise, identify and join rows with null, duplicate or skewed ids and keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import literals, quote_identifier
from creditloom.sources.scratch import cut_lineage, scratch_folder

# Only the most frequent keys are salted; any key outside the top 1,000 has under 0.1% of the rows.
MAX_HOT_KEYS = 1000
HOT_KEY_ROW_THRESHOLD = 1000
N_SALTS = 256


def column(name: str) -> Column:
    """Return a column reference, quoting the name so that it may contain special characters."""
    return F.col(quote_identifier(name))


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names, name = {name.lower() for name in df.columns}, f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any columns with the same names."""
    struct_col = get_unused_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def materialise_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to Parquet in the shared scratch folder and read it back.

    Like a checkpoint, this survives executor loss, but it also gives the planner an accurate size.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_unique_row_id(df: DataFrame, id_column: str) -> tuple[DataFrame, str]:
    """Add a unique, non-null row id and return the DataFrame and the new column's name.

    Existing ids are reused if they are unique and non-null. Otherwise ids are generated and
    checkpointed, so that a task retry cannot assign different ones.
    """
    row_id_col = get_unused_column_name(df, "row")
    id_counts = df.groupBy(column(id_column).alias("id")).count()
    if id_counts.filter("id IS NULL OR count > 1").count() == 0:
        return df.withColumn(row_id_col, column(id_column)), row_id_col
    return (
        cut_lineage(df.withColumn(row_id_col, F.monotonically_increasing_id())),
        row_id_col,
    )


def find_hot_keys(key_counts: DataFrame, key: str) -> list:
    """Return the keys frequent enough to need salting, given the row ``count`` of each key."""
    frequent_keys = key_counts.filter(f"count > {HOT_KEY_ROW_THRESHOLD}").orderBy(
        F.desc("count")
    )
    return [row[key] for row in frequent_keys.take(MAX_HOT_KEYS)]


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    hot_keys: list | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting hot keys to reduce skew.

    If ``hot_keys`` is not given, they are detected by first counting the rows per key.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(df.groupBy(join_key).count(), join_key)
    if not hot_keys:
        return df.join(lookup_df, join_key, "left")
    n_salts = f"IF({join_key} IN ({literals(hot_keys)}), {N_SALTS}, 1)"
    salted_df = df.selectExpr(
        "*", f"int(pmod(xxhash64({salt_by}), {n_salts})) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")
