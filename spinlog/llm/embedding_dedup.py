"""Find near-duplicate embeddings with lattice-based LSH, verified by cosine similarity.

Identical vectors are deduplicated first. In every hash table, each distinct vector is assigned to
its home cell and its probe cells, and is compared with the vectors whose home is one of those
cells. Large cells are split into tiles that are processed as separate groups. A pair is counted
only at its first collision, so each tile emits just a link count and one spanning link per vector,
and candidate pairs are never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spinlog.llm import arrays
from spinlog.llm.frames import job_steps, with_components
from spinlog.llm.lattice import LatticeHash, unit_vectors, probes_home_cell
from spinlog.operators.joins import lookup_join
from spinlog.sources.scratch import Save, materialize

# Target number of vectors per shard of a cell. Each tile compares a pair of shards.
SHARD_VECTORS = 1024

# Small tiles are batched into one matrix multiplication of about this many rows.
SLAB_VECTORS = 256

# Vectors are shuffled once per cell assignment. Limiting the tables per pass bounds disk usage.
TABLES_PER_PASS = 4


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.93, recall: float = 0.98
) -> DataFrame:
    """Link rows with the same `label` and an `embedding` cosine similarity of at least `min_cosine`.

    Returns one row per input row with `vec_id`, `n_links` (the number of linked rows),
    `component_id` (the smallest id in its connected component) and `kept` (whether the row has
    that id). There are no false positives, and a pair at the threshold is found with probability
    `recall` regardless of dataset size.

    Rows are never linked if the label is null, or if the vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different dimensions are not linked either. Duplicate
    rows link to each other. Rows with a null id can be linked but are never kept. Other columns
    are ignored.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall < 1:
        raise ValueError("The cosine must be in (0, 1] and the recall in (0, 1).")
    digest = struct(xxhash64("label", "embedding"), xxhash64("embedding", "label"))
    rows = vectors.select("vec_id", "label", "embedding")
    rows = rows.withColumn("digest", when(_is_comparable(), digest))
    with job_steps(vectors.sparkSession) as save:
        nodes = save(_distinct_vectors(rows))
        max_label_count = (
            nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        )
        hasher = LatticeHash.tuned(max_label_count, min_cosine, recall)
        tables = range(hasher.tables)
        pass_results = [
            save(
                _find_similar_nodes(
                    nodes, hasher, tables[start:][:TABLES_PER_PASS], min_cosine, save
                )
            )
            for start in tables[::TABLES_PER_PASS]
        ]
        matches = reduce(DataFrame.unionByName, pass_results)
        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
        linked = nodes.join(degrees, "node", "left").select(
            "node", "first_id", "digest", n_links
        )
        linked = materialize(
            with_components(linked, matches.select("node", "root"), save)
        )
    members = lookup_join(rows, linked, "digest", "left", spread_by="vec_id")
    component_id = coalesce("component_id", "vec_id")
    return members.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return isnotnull("label") & is_finite & exists("embedding", lambda x: x != 0)


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    """Deduplicate by label and vector, adding a `node` id, a `copies` count and the `first_id`."""
    by_digest = rows.dropna(subset="digest").groupBy("digest")
    return by_digest.agg(
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in ("label", "embedding")),
    ).withColumn("node", monotonically_increasing_id())


def _find_similar_nodes(
    nodes: DataFrame, hasher: LatticeHash, tables: range, min_cosine: float, save: Save
) -> DataFrame:
    """Return partial counts of each `node`'s `links` first found in `tables`, with a `root`."""

    @arrow_udf("array<long>")
    def compute_cells(embeddings: pa.Array) -> pa.Array:
        cells = np.empty((len(embeddings), len(tables) * (hasher.probes + 1)), np.int64)
        for indices, unit_vecs in _group_by_dimension(embeddings):
            cells[indices] = np.hstack(
                [hasher.cells(unit_vecs, table) for table in tables]
            )
        return arrays.to_list_array(
            cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]
        )

    assignments = nodes.select(
        "node", "label", posexplode_outer(compute_cells("embedding"))
    )
    assignments = assignments.select(
        "node",
        xxhash64("label", "col").alias("cell"),
        (col("pos") / (hasher.probes + 1) + tables.start).cast("int").alias("table"),
        (col("pos") % (hasher.probes + 1) == 0).alias("at_home"),
    )
    tiled = _assign_tiles(save(assignments)).join(
        nodes.select("node", "label", "copies", "embedding"), "node"
    )
    compare = partial(_compare_tiles, hasher=hasher, min_cosine=min_cosine)
    by_tile = tiled.repartition("cell", "tile").sortWithinPartitions("cell", "tile")
    return by_tile.mapInArrow(compare, "node long, links long, root long")


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Replicate each row to every `tile` of its `shard`, dropping cells with no candidate pairs."""
    cells = assignments.groupBy("cell").agg(
        count("*").alias("size"), bool_or("at_home").alias("is_a_home")
    )
    n_shards = ceil(col("size") / SHARD_VECTORS).alias("shards")
    candidate_cells = cells.filter(col("is_a_home") & (col("size") > 1)).select(
        "cell", n_shards
    )
    sharded = lookup_join(
        assignments, candidate_cells, "cell", spread_by="node"
    ).select(
        "*",
        pmod(xxhash64("node"), "shards").alias("shard"),
        explode(sequence(lit(0), col("shards") - 1)).alias("other"),
    )
    tile = least("shard", "other") * col("shards") + greatest("shard", "other")
    return sharded.select(*assignments.columns, "shard", "other", tile.alias("tile"))


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension, yielding each group's row indices and unit vector matrix."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, unit_vectors(
            embeddings.take(indices).flatten().to_numpy().reshape(-1, dim)
        )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], hasher: LatticeHash, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch, tile_sizes in arrays.rebatch_by_group(batches, ["cell", "tile"]):
        offsets = arrays.lengths_to_offsets(tile_sizes)
        for tile_slice in arrays.bounded_slices(tile_sizes, SLAB_VECTORS):
            chunk = batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]
            for indices, unit_vecs in _group_by_dimension(chunk["embedding"]):
                yield _compute_links(
                    chunk.drop_columns("embedding").take(indices),
                    unit_vecs,
                    hasher,
                    min_cosine,
                )


def _compute_links(
    batch: pa.RecordBatch, unit_vecs: np.ndarray, hasher: LatticeHash, min_cosine: float
) -> pa.RecordBatch:
    cols = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
    }
    node = cols["node"]
    is_home = cols["at_home"]
    copies = cols["copies"]
    low, high = np.nonzero(
        (unit_vecs @ unit_vecs.T >= min_cosine) & (node[:, None] < node)
    )
    collides = (is_home[low] | is_home[high]) & (
        cols["other"][low] == cols["shard"][high]
    )
    for name in ("cell", "tile", "label"):
        collides &= cols[name][low] == cols[name][high]
    low, high = _deduplicate_pairs(
        low[collides], high[collides], unit_vecs, cols["table"], is_home, hasher
    )

    n_links = np.bincount(low, copies[high], len(node)) + np.bincount(
        high, copies[low], len(node)
    )
    roots = np.arange(len(node))
    arrays.union_sets(roots, low, high)
    result = {"node": node, "links": n_links.astype(np.int64), "root": node[roots]}
    return pa.record_batch(result).filter(n_links > 0)


def _deduplicate_pairs(
    low: np.ndarray,
    high: np.ndarray,
    unit_vecs: np.ndarray,
    tables: np.ndarray,
    is_home: np.ndarray,
    hasher: LatticeHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collided earlier. Within a table, the lower node's home cell comes first."""
    table = 0
    while len(pending := np.flatnonzero(tables[low] >= table)):
        needs_hash = np.zeros(len(unit_vecs), bool)
        needs_hash[low[pending]] = needs_hash[high[pending]] = True
        cells = np.zeros((len(unit_vecs), hasher.probes + 1), np.int64)
        cells[needs_hash] = hasher.cells(unit_vecs[needs_hash], table)

        lower, higher = low[pending], high[pending]
        in_lower_cell = probes_home_cell(cells[higher], cells[lower])
        in_either_cell = in_lower_cell | probes_home_cell(cells[lower], cells[higher])
        seen = np.where(
            tables[lower] == table, in_lower_cell & ~is_home[lower], in_either_cell
        )
        low = np.delete(low, pending[seen])
        high = np.delete(high, pending[seen])
        table += 1
    return low, high
