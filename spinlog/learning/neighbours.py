"""Find similar tracks by their co-occurrence in listening histories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, explode, lit, sqrt, stack, struct

from spinlog.operators.joins import lookup_join
from spinlog.operators.loading import NAMES
from spinlog.operators.ordering import top_k_per_group
from spinlog.operators.sessions import listener_plays, with_next_plays
from spinlog.sources.scratch import materialize

# The co-occurrence count at which shrinkage halves a pair's similarity.
SIMILARITY_SHRINKAGE = 2


def similar_tracks_by_listening(
    staged: DataFrame, k: int = 10, lookahead: int = 3
) -> DataFrame:
    """Return each track's `k` nearest neighbours by co-occurrence.

    Two plays co-occur if one is among the same listener's next `lookahead` plays and starts within
    half an hour. `similarity` ranges from 0 to 1 and normalizes the co-occurrence count
    (`together`) by the geometric mean of the two tracks' play counts to reduce popularity bias.
    Shrinkage discounts pairs seen only once or twice.
    """
    plays = materialize(listener_plays(staged))
    play_counts = plays.groupBy(NAMES).agg(count("*").alias("plays"))
    plays = with_next_plays(
        lookup_join(plays, play_counts, NAMES, spread_by="uts"), lookahead
    )
    pairs = plays.select(
        struct(*NAMES, "plays").alias("a"), explode("next_plays").alias("b")
    )
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("own", "other")
    similar_cols = {f"similar_{name}": col("other")[name] for name in (*NAMES, "plays")}
    edges = (
        pairs.filter(col("a") != col("b"))
        .select(both_directions)
        .withColumns(similar_cols)
    )
    pair_counts = (
        edges.select("own.*", *similar_cols)
        .groupBy(*NAMES, "plays", *similar_cols)
        .count()
    )

    pair_count = col("count")
    max_count = 2 * lookahead * sqrt(col("plays").cast("double") * col("similar_plays"))
    similarity = (
        pair_count / max_count * pair_count / (pair_count + SIMILARITY_SHRINKAGE)
    )
    scored = pair_counts.withColumns({"together": pair_count, "similarity": similarity})
    neighbour_keys = ["similar_artist", "similar_track"]
    nearest = top_k_per_group(scored, NAMES, [desc("similarity"), *neighbour_keys], k)
    return nearest.select(*NAMES, "position", *neighbour_keys, "together", "similarity")
