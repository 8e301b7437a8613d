"""Left-join rows to their parent user and list. Rows with a missing parent are kept, with nulls in its columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.skew import lookup, lookup_all


def with_creator(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the creator's ``registration_dt`` and ``last_login_dt``."""
    return lookup(df, _select_creator_columns(users), ["creator_id"])


def with_list_and_creator(
    todos: DataFrame, lists: DataFrame, users: DataFrame
) -> DataFrame:
    """Add ``list_title``, ``list_created_at`` and ``owner_id``, followed by the columns of ``with_creator``."""
    creators = _select_creator_columns(users)
    lists = lists.select(
        col("id").alias("list_id"),
        col("title").alias("list_title"),
        col("created_at").alias("list_created_at"),
        col("creator_id").alias("owner_id"),
    )
    joined_df = lookup_all(todos, [(lists, ["list_id"]), (creators, ["creator_id"])])
    return joined_df.select(*todos.columns, *lists.columns[1:], *creators.columns[1:])


def _select_creator_columns(users: DataFrame) -> DataFrame:
    return users.select(
        col("id").alias("creator_id"), "registration_dt", "last_login_dt"
    )
