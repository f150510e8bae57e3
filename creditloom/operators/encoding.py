"""Ordinal encoding of categories, fitted once and applied identically in training and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import csv_text
from creditloom.functions.arithmetic import flag
from creditloom.functions.sql import alias_expressions, literal, quote_identifier
from creditloom.operators.frames import (
    with_sql_columns,
    melt,
    aggregate_by,
    aggregate_melted,
    text_columns,
)
from creditloom.operators.joins import SALT, salt_expr
from creditloom.operators.ordering import with_running_totals
from creditloom.sources.schemas import CLIENT_KEY

# The placeholder category for nulls, and the fallback for values unseen in training.
NULL_CATEGORY = "nan"
UNKNOWN_CATEGORY = "unknown"

# A column's codes are inlined in the query plan up to these limits, and joined beyond them.
MAX_INLINE_CATEGORIES = 256
MAX_INLINE_BYTES = 64 * 1024


def fit_category_codes(
    df: DataFrame, columns: Sequence[str], null_category: str | None = NULL_CATEGORY
) -> DataFrame:
    """Return ``column_name``, ``category``, ``code`` and ``n_rows`` for each distinct value.

    Codes start at 0 and follow code point order. Strings are compared exactly. Nulls are mapped
    to ``null_category``, or dropped if it is None.
    """
    melted = melt(df, columns, lambda name: _category(name, null_category))
    counts = aggregate_melted(
        melted, columns, ["value"], {"n_rows": "count(*)", "n": "1"}
    )
    ranked = with_running_totals(
        counts.filter("value IS NOT NULL"), ["column_name"], "value", ["n"]
    )
    return ranked.selectExpr(
        "column_name", "value AS category", "int(n_before) AS code", "n_rows"
    )


def _category(column: str, null_category: str | None) -> str:
    return f"coalesce(string({quote_identifier(column)}), {literal(null_category)})"


@dataclass
class _ColumnEncoding:
    """Encoding metadata for one column; ``inline`` is None if the mapping is too large to inline."""

    size: int = 0
    unseen: int = 0
    inline: dict[str, int] | None = field(default_factory=dict)


class Vocabulary:
    """Fitted category codes per column. ``entries`` is the output of ``fit_category_codes``."""

    def __init__(
        self,
        entries: DataFrame,
        columns: Sequence[str],
        null_category: str | None = NULL_CATEGORY,
    ):
        self.entries = entries
        self.columns = list(columns)
        self.null_category = null_category

    @classmethod
    def learn(
        cls, df: DataFrame, null_category: str | None = NULL_CATEGORY
    ) -> "Vocabulary":
        """Fit a vocabulary on all string columns of ``df``."""
        columns = text_columns(df)
        return cls(
            fit_category_codes(df, columns, null_category), columns, null_category
        )

    @property
    def sizes(self) -> dict[str, int]:
        """The number of categories in each column."""
        return {name: encoding.size for name, encoding in self._codes.items()}

    def encode(
        self,
        df: DataFrame,
        row_id: Sequence[str] = (CLIENT_KEY,),
        count_unseen: bool = False,
    ) -> DataFrame:
        """Replace each fitted column with its codes. Rows are encoded independently.

        Unseen values get the code of ``unknown`` if it is in the vocabulary, or else the next
        unused code. ``count_unseen`` adds their per-row count as ``n_unseen``. ``row_id`` is used
        to salt skewed categories when a column's mapping is large enough to need a join.
        """
        salted = df.selectExpr("*", salt_expr(row_id))
        joined = salted
        exprs = {name: quote_identifier(name) for name in df.columns}
        unseen_flags = []
        for index, (name, encoding) in enumerate(self._codes.items()):
            category = _category(name, self.null_category)
            if encoding.inline is None:
                code = f"_code_{index}"
                joined = with_sql_columns(joined, {"_category": category}).join(
                    self._codes_by_salt(salted, name, code), ["_category", SALT], "left"
                )
            else:
                code = _code_lookup_expr(category, encoding.inline)
            exprs[name] = (
                f"IF({category} IS NULL, NULL, coalesce({code}, {encoding.unseen}))"
            )
            unseen_flags.append(flag(f"{category} IS NOT NULL AND {code} IS NULL"))
        if count_unseen:
            exprs["n_unseen"] = " + ".join(["0", *unseen_flags])
        return joined.selectExpr(*alias_expressions(exprs))

    def _codes_by_salt(
        self, salted: DataFrame, column: str, code_col: str
    ) -> DataFrame:
        """Build a code lookup table for the distinct (category, salt) pairs in ``salted``."""
        category = _category(column, self.null_category)
        pairs = salted.selectExpr(f"{category} AS _category", SALT).distinct()
        lookup = self.entries.filter(f"column_name = {literal(column)}")
        return pairs.join(
            lookup.selectExpr("category AS _category", f"code AS {code_col}"),
            "_category",
        )

    @cached_property
    def _codes(self) -> dict[str, _ColumnEncoding]:
        """Collect each column's cardinality, and its codes only if they fit the inline limits."""
        unknown_code = f"max(IF(category = {literal(UNKNOWN_CATEGORY)}, code, NULL))"
        column_stats = aggregate_by(
            self.entries,
            ["column_name"],
            {
                "size": "count(*)",
                "unseen": f"coalesce({unknown_code}, count(*))",
                "small": f"count(*) <= {MAX_INLINE_CATEGORIES}"
                f" AND sum(octet_length(category)) <= {MAX_INLINE_BYTES}",
            },
        )
        entries_with_stats = self.entries.join(F.broadcast(column_stats), "column_name")
        encodings = {}
        for entry in entries_with_stats.filter("small OR code = 0").collect():
            initial_encoding = _ColumnEncoding(
                entry.size, entry.unseen, {} if entry.small else None
            )
            encoding = encodings.setdefault(entry.column_name, initial_encoding)
            if entry.small:
                encoding.inline[entry.category] = entry.code
        return {name: encodings.get(name, _ColumnEncoding()) for name in self.columns}


def _code_lookup_expr(category: str, codes: dict[str, int]) -> str:
    if not codes:
        return "CAST(NULL AS INT)"
    pairs = ", ".join(
        f"{literal(value)}, {code}" for value, code in sorted(codes.items())
    )
    return f"try_element_at(map({pairs}), {category})"


def encode_within_scope(melted: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Encode strings that have no saved vocabulary by fitting one per ``scope`` group.

    The string column ``value`` of ``melted`` is replaced with ``category`` and ``code``. Groups
    with only numbers and nulls need no encoding and are dropped. Each group is ranked in a single
    task, so it must be inherently small, such as one column of one uploaded file.
    """
    window = f"PARTITION BY {', '.join(scope)}"
    return (
        melted.selectExpr("*", f"{_category('value', NULL_CATEGORY)} AS category")
        .selectExpr(
            "*",
            f"dense_rank() OVER ({window} ORDER BY category) - 1 AS code",
            f"bool_or(NOT {csv_text.is_decimal('value')}) OVER ({window}) AS has_words",
        )
        .filter("has_words")
        .drop("value", "has_words")
    )
