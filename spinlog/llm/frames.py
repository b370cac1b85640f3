"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    regexp_replace,
    split,
    transform,
    when,
)

from spinlog.operators.graphs import connected_components
from spinlog.operators.joins import lookup_join
from spinlog.sources.scratch import Save, working_tables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return array_remove(split_words_keep_empty(text), "")


def split_words_keep_empty(text: Column | str) -> Column:
    """Split faster than `words`; leading, trailing or repeated whitespace gives empty strings."""
    text = coalesce(text, lit(""))
    # Splitting on a single character is three times as fast as splitting on a regex.
    has_other_space = reduce(or_, (text.contains(char) for char in "\n\t\r\v\f"))
    normalized = when(has_other_space, regexp_replace(text, r"[\t-\r]", " ")).otherwise(
        text
    )
    return split(normalized, " ")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null text gives one empty line."""
    return split(coalesce(text, lit("")), "\n")


def has_word(text: Column) -> Column:
    return text.rlike(r"\S")


def text_version_hash(text: Column | str) -> Column:
    """Hash the text to distinguish versions that share a `doc_id`."""
    return F.hash(text)


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, regardless of downstream use.

    The optimizer inlines plain column expressions into filters and lambdas, where they would run
    for every array element. It never inlines through a generator.
    """
    return explode(array(value))


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, which may reference it several times."""
    return transform(array(value), func)[0]


def mask_columns(df: DataFrame, *exclude: str) -> DataFrame:
    """Rename columns not in `exclude` by position, to avoid collisions with temporary columns."""
    return df.toDF(
        *(
            name if name in exclude else _masked_column_name(i)
            for i, name in enumerate(df.columns)
        )
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, added: Sequence[str] = ()
) -> DataFrame:
    """Restore the original columns and append `added`, replacing originals of the same name."""
    restored = [
        col(
            _masked_column_name(i) if _masked_column_name(i) in df.columns else name
        ).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in added
    ]
    return df.select(*restored, *added)


def _masked_column_name(index: int) -> str:
    return f"_stowed_{index}"


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which jobs use to choose their partitioning."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def partition_round_robin(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Assign zero-based group ids to partitions round-robin, avoiding hash partitioning skew."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(n_groups, n_partitions), col(group_col).cast("int"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value, restoring it when the block exits."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def job_steps(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that saves intermediate results to shared storage until the block exits.

    Within the block, a step's shuffle files are cleaned up as soon as its result is written, so
    executors only need enough disk for the largest step rather than for all steps combined.
    """
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), working_tables(spark) as save:
        yield save


def with_components(nodes: DataFrame, edges: DataFrame, save: Save) -> DataFrame:
    """Add each node's connected `component` and its smallest `first_id` as `component_id`."""
    components = connected_components(edges, save)
    labelled = nodes.join(components, "node", "left")
    labelled = save(labelled.withColumn("component", coalesce("component", "node")))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(labelled, component_ids, "component", spread_by="node")
