"""Join helpers that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spinlog.sources.scratch import materialize

# Skew detection samples one in this many rows.
SAMPLE_ONE_IN = 100

# Number of salts a key gets for each average-sized shuffle partition its rows would fill.
SALTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join a large DataFrame to a lookup with few rows per key (inner, left, semi or anti join).

    Each skewed key is salted on the `spread_by` column, with a salt count proportional to its row
    count, and only its lookup rows are replicated. Spark chooses the join strategy, and salting is
    skipped when it is known to broadcast one side. Building the join doesn't trigger a job.

    Adaptive query execution (AQE) isn't sufficient: it doesn't split a skewed partition when the
    lookup is an aggregate on the join key, which is the usual case here.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup) or (how == "inner" and fits_broadcast(df)):
        return df.join(lookup, join_keys, how)

    skewed = broadcast(find_skewed_keys(df, join_keys, spread_by))
    is_skewed = _join_key_hash(join_keys, typed_as=df) == col("_hash")
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(F.hash(spread_by), num_salts).alias("_salt")
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    salted = (
        df.join(skewed, is_skewed, "left").select("*", row_salt).drop(*skewed.columns)
    )
    replicated = (
        lookup.join(skewed, is_skewed, "left")
        .select("*", all_salts)
        .drop(*skewed.columns)
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def find_skewed_keys(
    df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Return the `_hash` and salt count (`_salts`) of each key that needs more than one salt.

    Their row shares sum to at most 1, so there are fewer than `SALTS_PER_PARTITION` such keys per
    shuffle partition. Sampling is hash-based, so it is deterministic across tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.filter(xxhash64(spread_by, *join_keys) % SAMPLE_ONE_IN == 0)
    key_counts = sample.groupBy(
        _join_key_hash(join_keys, typed_as=df).alias("_hash")
    ).count()
    share = col("count") / key_counts.agg(F.sum("count")).scalar()
    num_salts = ceil(share * num_partitions * SALTS_PER_PARTITION).cast("int")
    return key_counts.select("_hash", num_salts.alias("_salts")).filter(
        col("_salts") > 1
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` during the scan with a semi join if `keys_df` is small enough to broadcast.

    Otherwise return `df` unchanged, since the downstream join has to shuffle it anyway.
    """
    return (
        df.join(keys_df, keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's own estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a join, this is the product of its input sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup estimated as too large to broadcast, so joins use its actual size."""
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def _join_key_hash(join_keys: Sequence[str], typed_as: DataFrame) -> Column:
    """Hash the join keys consistently on both sides, even if their types differ in width."""
    dtypes = dict(typed_as.dtypes)
    return xxhash64(*(col(key).try_cast(dtypes[key]) for key in join_keys))
