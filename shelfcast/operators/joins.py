"""Join helpers that broadcast based on known row counts and otherwise mitigate skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from shelfcast.sources.scratch import stage_counted

# Broadcast threshold. Callers pass a few numeric columns, so this is about 100 MB in memory.
BROADCAST_ROWS = 1_000_000
MAX_SALTS = 256
SALT = "salt"


def are_few(row_count: int) -> bool:
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count``, an upper bound for ``df``, is within the threshold."""
    return broadcast(df) if are_few(row_count) else df


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate that will be joined back to many rows.

    A small result is broadcast. A large one is read from storage and reshuffled, which lets adaptive
    query execution split skewed partitions; it cannot do so for a join directly above an aggregate.
    """
    return broadcast_if_small(*stage_counted(df, label))


def fan_out(
    rows: DataFrame, right: DataFrame, on: Sequence[str], right_row_count: int
) -> DataFrame:
    """Inner join on low-cardinality keys, such as the month, avoiding a single task per key.

    If ``right`` is too large to broadcast, ``rows`` are salted by a hash of all their columns and
    ``right`` is replicated once per salt.
    """
    if are_few(right_row_count):
        return rows.join(broadcast(right), list(on))
    num_salts = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    salted = rows.withColumn("share", pmod(F.hash(*rows.columns), lit(num_salts)))
    replicated = right.withColumn(
        "share", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated, [*on, "share"]).drop("share")


def salted_lookup(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str,
    enrich: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join each row to the columns that ``enrich`` adds for its keys, salting to handle skew.

    Rows are salted by id. ``enrich`` receives the distinct key and salt combinations present, so
    only frequent keys are replicated. It must preserve the ``salt`` column.
    """
    salted = rows.withColumn(SALT, pmod(F.hash(id_col), lit(MAX_SALTS)))
    enriched = enrich(salted.select(*keys, SALT).distinct())
    return salted.join(enriched.hint("merge"), [*keys, SALT]).drop(SALT)
