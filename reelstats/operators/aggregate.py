"""Sum-and-count aggregation states.

Every average in the library is carried as a ``(rating_sum, n_ratings)`` state
until the last step.  States merge by addition, so an analysis can aggregate
the fact table early (map-side partial aggregation collapses hot keys before
the shuffle), join the small aggregate to a dimension, and roll it up again.
A state joined to a dimension row that stands for ``m`` contributions is
scaled by ``m``; that keeps averages weighted by ratings rather than averaging
averages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_SUM = "rating_sum"
N_RATINGS = "n_ratings"
AVG_RATING = "avg_rating"


def counted(ratings: DataFrame) -> DataFrame:
    """Counted ratings: rows with a non-null rating.  Repeats are never removed."""
    return ratings.where(F.col("rating").isNotNull())


def rating_state(
    df: DataFrame, keys: Sequence[str | Column], value: str = "rating"
) -> DataFrame:
    """``(rating_sum, n_ratings)`` per key over the rows of ``df``."""
    return df.groupBy(*keys).agg(
        F.sum(value).alias(RATING_SUM), F.count(F.lit(1)).alias(N_RATINGS)
    )


def scale_state(weight: str | Column) -> list[Column]:
    """State columns multiplied by a row multiplicity ``weight``."""
    w = F.col(weight) if isinstance(weight, str) else weight
    return [
        (F.col(RATING_SUM) * w).alias(RATING_SUM),
        (F.col(N_RATINGS) * w).alias(N_RATINGS),
    ]


def merge_state(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Roll states up to ``keys`` by adding sums and counts."""
    return df.groupBy(*keys).agg(
        F.sum(RATING_SUM).alias(RATING_SUM), F.sum(N_RATINGS).alias(N_RATINGS)
    )


def average() -> Column:
    """Mean from a state: NaN if any contribution was NaN, null if the count is 0."""
    n = F.col(N_RATINGS)
    return F.when(n > 0, F.col(RATING_SUM) / n)


def finish(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., avg_rating, n_ratings`` from a state."""
    return df.select(*keys, average().alias(AVG_RATING), F.col(N_RATINGS))
