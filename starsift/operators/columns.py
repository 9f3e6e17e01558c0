"""Helpers for common column transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    posexplode,
    posexplode_outer,
    struct,
    when,
)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, which
    would parse a document several times. Generator output is never inlined.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(F.array(struct(*fields))))


def explode_with_position(
    df: DataFrame,
    array: Column | str,
    position_col: str,
    element_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array into ``element_col``, with the 1-based position in ``position_col``.

    With ``keep_empty``, an empty or null array produces one row with both columns null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    exploded = df.select("*", explode(array).alias(position_col, element_col))
    return exploded.withColumn(position_col, col(position_col) + 1)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )


def rounded_sort_key(score: Column, decimals: int = 9) -> Column:
    """Return a sort key that compares scores rounded to ``decimals`` decimal places.

    Spark's ``round`` gives the same order, but converts every value via a decimal string.
    """
    return floor(score * 10**decimals + 0.5)
