"""Current versions of dimension rows and the lookups built from them.

The user and occupation files restate a key on a later line; the latest line
wins.  ``max_by`` keeps that as a hash aggregate with map-side partial
aggregation, so no sort and no single task sees a whole key's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.labels import age_group

LATEST = "_latest"


def latest_by(
    df: DataFrame, key: str, order: str = "line_no", columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the largest ``order``, columns unchanged.

    Rows that tie on ``order`` must be copies of each other.  Only ``columns``
    are carried, so the scan reads only them; a single fixed-width column keeps
    the aggregate a hash aggregate.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c != key]
    if len(columns) == 1:
        (only,) = columns
        return df.groupBy(key).agg(F.max_by(F.col(only), F.col(order)).alias(only))
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*columns), F.col(order)).alias(LATEST))
        .select(key, *[F.col(f"{LATEST}.{c}").alias(c) for c in columns])
    )


def users_current(users: DataFrame) -> DataFrame:
    """Latest line of each user, all columns as stored."""
    return latest_by(users, "user_id")


def occupations_current(occupations: DataFrame) -> DataFrame:
    """Latest line of each occupation code, names as stored."""
    return latest_by(occupations, "occupation_id")


def occupation_names(occupations: DataFrame) -> DataFrame:
    """``occupation_id -> occupation`` from the latest line of each code, broadcast when bounded."""
    names = latest_by(occupations, "occupation_id", columns=["occupation"])
    return names


def name_occupation(occupation_id: str = "occupation_id", name: str = "occupation"):
    """Name of a code, else the code as decimal text; a null code gives null."""
    code = F.col(occupation_id)
    return F.when(code.isNotNull(), F.coalesce(F.col(name), code.cast("string")))


def user_occupation_lookup(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Each user's current occupation code and its current name."""
    current = latest_by(users, "user_id", columns=["occupation_id"])
    return current.join(occupation_names(occupations), "occupation_id", "left").select(
        "user_id", "occupation_id", name_occupation().alias("occupation")
    )


def user_profile(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Each user's current gender, age band and occupation name, one row per user."""
    current = latest_by(users, "user_id", columns=["gender", "age", "occupation_id"])
    return current.join(occupation_names(occupations), "occupation_id", "left").select(
        "user_id",
        "gender",
        age_group("age").alias("age_group"),
        name_occupation().alias("occupation"),
    )


def user_attribute_weights(users: DataFrame, attribute) -> DataFrame:
    """``user_id, <attribute>, n_user_rows``: how many users rows give each user that value.

    A rating pairs with every users row of its user, so a repeated or restated
    user contributes the rating once per row.  Collapsing the rows to weights
    keeps that multiplicity while the join carries one row per distinct value.
    """
    return users.groupBy("user_id", attribute).agg(F.count(F.lit(1)).alias("n_user_rows"))
