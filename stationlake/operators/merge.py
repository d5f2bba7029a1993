"""Key-based joins, deduplication and upserts for DataFrames. Null is treated as a regular key value."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MergeRule = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


class AmbiguousMergeError(ValueError):
    """Raised when multiple incoming rows match the same stored key."""


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the key columns from ``left_df``."""
    aliases = {name: f"_right_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    rows_per_salt: int = 1000,
) -> DataFrame:
    """Run a salted many-to-many inner join. Each key's salt count scales with its row count in ``left_df``.

    Adaptive query execution detects skew from input size, so it misses keys where only the output is large.
    """
    key = list(key)
    salt_counts_df = left_df.groupBy(*key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    salted_df = left_df.join(salt_counts_df, key).withColumn(
        "_salt", F.pmod(F.xxhash64(*left_df.columns), "_salts")
    )
    replicated_df = right_df.join(salt_counts_df, key).withColumn(
        "_salt", F.expr("explode(sequence(0L, _salts - 1))")
    )
    return salted_df.join(replicated_df, [*key, "_salts", "_salt"]).drop(
        "_salts", "_salt"
    )


def semi_join(left_df: DataFrame, right_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the left rows with a matching key in ``right_df``, deduplicating its keys before the shuffle."""
    return null_safe_join(left_df, right_df.select(*key).distinct(), key, "left_semi")


def anti_join(left_df: DataFrame, right_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the left rows with no matching key in ``right_df``, deduplicating its keys before the shuffle."""
    return null_safe_join(left_df, right_df.select(*key).distinct(), key, "left_anti")


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], count_col: str = "copies"
) -> DataFrame:
    """Return the keys that occur more than once, with their row counts."""
    return (
        df.groupBy(*key).agg(F.count("*").alias(count_col)).filter(F.col(count_col) > 1)
    )


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Select one row per key with an aggregate, so partial aggregation reduces hot keys before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*key, *order_cols)]
    selected_df = df.groupBy(*key).agg(
        agg_func(F.struct(*order_cols, *other_cols)).alias("_best")
    )
    return selected_df.select(*key, "_best.*").select(*df.columns)


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order_cols`` values for each key. Nulls sort lowest."""
    return _select_row_per_key(df, key, order_cols, F.max)


def min_row_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the lowest ``order_cols`` values for each key. Nulls sort lowest."""
    return _select_row_per_key(df, key, order_cols, F.min)


def upsert(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert all incoming rows, including duplicates, replacing every stored row with a matching key."""
    return anti_join(stored, updates, key).unionByName(updates)


def upsert_strict(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply ``upsert``, but raise ``AmbiguousMergeError`` if multiple incoming rows match a stored key."""
    conflicts = semi_join(find_duplicate_keys(updates, key), stored, key).head(1)
    if conflicts:
        raise AmbiguousMergeError(
            f"several incoming rows match one stored key, for example {conflicts[0].asDict()}"
        )
    return upsert(stored, updates, key)


def upsert_by_max(*order_cols: str) -> MergeRule:
    """Return a merge rule that keeps the stored or incoming row with the highest ``order_cols`` per incoming key."""

    def merge(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
        candidates_df = semi_join(stored, updates, key).unionByName(updates)
        return anti_join(stored, updates, key).unionByName(
            max_row_per_key(candidates_df, key, order_cols)
        )

    return merge
