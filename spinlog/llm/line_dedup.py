"""Line deduplication with an exact set-similarity join, using only DataFrame functions.

Each line is treated as a set of words. It is removed if its Jaccard similarity with an earlier
line, ordered by `doc_id` and line number, is at least the threshold.

The join follows PPJoin (Xiao et al., 2008): words are sorted by ascending frequency and only each
line's prefix is indexed. Length filters, positional filters and a parity bitmap filter (Sandes et
al., 2020) prune the candidate pairs before they are verified against the actual words.

The index key is a prefix word together with its successor. If a line has `a` words that another
lacks and lacks `b` of the other's, at most 2a + b of its keys fail to match, so the two share one
of its first 2a + b + 1 keys and there are no false negatives. As a corpus grows, unrelated lines
increasingly share single words, but they collide on these two-word keys far less often.
"""

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spinlog.llm.frames import (
    has_word,
    job_steps,
    let_bind,
    split_lines,
    evaluate_once,
    setting,
    mask_columns,
    restore_columns,
    text_version_hash,
    words,
    split_words_keep_empty,
)
from spinlog.operators.joins import find_skewed_keys, lookup_join
from spinlog.operators.ordering import top_k_per_group
from spinlog.sources.scratch import Save, materialize

# Number of hashed word frequency counters, small enough to fit in the CPU cache.
# Hash collisions degrade the frequency ordering, but any fixed order gives the same matches.
RARITY_COUNTERS = 2**16

# Number of 64-bit words in a line's parity bitmap. Each bit covers one bucket of word hashes.
PARITY_WORDS = 4

# The first pass compares lines with this many of the earliest lines per key. That resolves most of
# a large near-duplicate cluster, so only the rest is compared with all earlier lines sharing a key.
FIRST_TRIES = 4

# Use a shuffled hash join when partitions are at most this size at runtime, avoiding two sorts.
_HASH_JOIN_LIMIT = ("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")

_DOCUMENT = ["doc_id", "version"]
_PLACE = [*_DOCUMENT, "line_no"]


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines from each `text` that are near-duplicates of an earlier line in any document.

    Returns every row with its updated `text`, original `n_lines` and zero-based `removed_lines`.
    Matching runs against the input, so a removed line can still cause later ones to be removed.
    Lines without words and null texts are preserved. Rows with a null `doc_id` are neither changed
    nor matched. Duplicate rows get identical results, and different texts with the same id are
    ordered by hash. Other columns pass through unless their names collide with an added column.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("The threshold must be above 0.5 and at most 1.")
    similarity = Fraction(threshold).limit_denominator(10**6)
    rows = mask_columns(docs, "doc_id", "text").withColumn(
        "version", text_version_hash("text")
    )
    texts = rows.select(*_DOCUMENT, "text").dropna()
    with job_steps(docs.sparkSession) as save, setting(
        docs.sparkSession, *_HASH_JOIN_LIMIT
    ):
        sets = save(
            _distinct_sets(
                texts, save(_build_frequency_table(texts)).scalar(), similarity
            )
        )
        unique_lines = sets.join(
            _find_duplicate_sets(texts, sets, similarity, save), "set_id", "left_anti"
        )
        unique_lines = materialize(
            unique_lines.groupBy(_DOCUMENT).agg(collect_list("line_no").alias("kept"))
        )
    deduplicated = _rebuild_texts(rows.join(unique_lines, _DOCUMENT, "left"))
    return restore_columns(deduplicated, docs, ["n_lines", "removed_lines"])


def _find_duplicate_sets(
    texts: DataFrame, sets: DataFrame, similarity: Fraction, save: Save
) -> DataFrame:
    """Return the `set_id` of every set that matches an earlier one."""
    set_metadata = sets.select("set_id", struct(*_PLACE).alias("place"), "parity")
    index = save(
        save(_candidate_prefix_entries(sets, similarity, save)).join(
            set_metadata, "set_id"
        )
    )

    earliest = save(top_k_per_group(index, ["key"], ["place"], FIRST_TRIES + 2))
    first_pass_index = earliest.filter(col("position") <= FIRST_TRIES)
    first_pass_pairs = save(_candidates(index, first_pass_index, similarity))
    # Only keys with at least FIRST_TRIES + 2 lines have unchecked pairs after the first pass.
    overflow_keys = earliest.filter(col("position") == FIRST_TRIES + 2).select("key")
    overflow_index = save(
        lookup_join(index, save(overflow_keys), "key", spread_by="set_id")
    )

    candidate_ids = first_pass_pairs.select(
        explode(array("set_id", "earlier")).alias("set_id")
    )
    candidate_ids = candidate_ids.union(overflow_index.select("set_id")).distinct()
    set_lines = save(_get_set_lines(texts, sets.join(candidate_ids, "set_id")))

    duplicates = save(_verify_pairs(first_pass_pairs, set_lines, similarity))
    remaining_pairs = _candidates(
        overflow_index.join(duplicates, "set_id", "left_anti"),
        overflow_index,
        similarity,
    )
    return duplicates.union(_verify_pairs(save(remaining_pairs), set_lines, similarity))


def _counter_index(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(RARITY_COUNTERS - 1).cast("int")


def _build_frequency_table(texts: DataFrame) -> DataFrame:
    """Return one row with an array of longs, each storing a counter's log count in its top byte."""
    lines_df = texts.select(explode(split_lines("text")).alias("line"))
    words_df = lines_df.select(explode(split_words_keep_empty("line")).alias("word"))
    all_counter_ids = texts.sparkSession.range(RARITY_COUNTERS).select(
        col("id").cast("int")
    )
    counters = words_df.select(_counter_index(xxhash64("word")).alias("counter")).union(
        all_counter_ids
    )
    log_count = shiftleft(floor(2 * log2(F.count("*"))), 56).alias("level")
    log_counts = counters.groupBy("counter").agg(log_count)
    return log_counts.agg(sort_array(collect_list(struct("counter", "level"))).level)


def _distinct_sets(
    texts: DataFrame, frequency_table: Column, similarity: Fraction
) -> DataFrame:
    """Return each distinct word set's `set_id`, first location, `size`, `prefix` and `parity`."""

    def encode_tokens(log_counts: Column) -> Column:
        def encode_token(word_hash: Column) -> Column:
            # Non-nullable array elements are sorted as primitives, which is several times faster.
            log_count = coalesce(get(log_counts, _counter_index(word_hash)), lit(0))
            return log_count.bitwiseOR(shiftrightunsigned(word_hash, 8))

        return transform("hashes", encode_token)

    hashes = array_distinct(
        transform(split_words_keep_empty("line"), lambda word: xxhash64(word))
    )
    tokenized = (
        texts.select(
            *_DOCUMENT, posexplode(split_lines("text")).alias("line_no", "line")
        )
        .select(
            *_PLACE,
            evaluate_once(array_remove(hashes, xxhash64(lit("")))).alias("hashes"),
        )
        .filter(F.size("hashes") > 0)
        .withColumn("rarity", frequency_table)
        .select(
            *_PLACE, sort_array(let_bind(col("rarity"), encode_tokens)).alias("tokens")
        )
        .withColumn(
            "short", evaluate_once(transform("tokens", lambda token: F.hash(token)))
        )
    )
    signatures = _with_parity(tokenized, "short").select(
        *_PLACE,
        F.size("short").alias("size"),
        F.slice("short", 1, _required_key_count(F.size("short"), similarity) + 1).alias(
            "prefix"
        ),
        "parity",
        xxhash64("tokens").alias("digest"),
        F.hash("tokens").alias("check"),
    )
    first_occurrences = top_k_per_group(signatures, ["digest", "check"], _PLACE, 1)
    return first_occurrences.select(
        monotonically_increasing_id().alias("set_id"), *signatures.columns[:-2]
    )


def _with_parity(rows: DataFrame, hashes_col: str) -> DataFrame:
    """Add a `parity` bitmap with one bit per bucket of 32-bit hashes, set if its count is odd.

    A hash's range selects the bitmap word, and its low six bits select the bit. Range boundaries
    are sorted into the array as sentinels. Every row gets them, so they cancel out under XOR.
    """
    boundaries = list(range(-(2**31), 2**31, 2**32 // PARITY_WORDS))
    starts = [
        *(array_position("in_order", boundary) for boundary in boundaries),
        F.size("in_order") + 1,
    ]
    ranges = [
        F.slice("in_order", start, end - start) for start, end in pairwise(starts)
    ]

    def toggle_bit(bits: Column, value: Column) -> Column:
        return bits.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), value))

    parity = transform(
        "ranges", lambda hashes: aggregate(hashes, lit(0).cast("long"), toggle_bit)
    )
    return (
        rows.withColumn(
            "in_order", evaluate_once(sort_array(concat(hashes_col, lit(boundaries))))
        )
        .withColumn("ranges", evaluate_once(array(ranges)))
        .withColumn("parity", parity)
    )


def _required_key_count(size: Column, similarity: Fraction) -> Column:
    """Return the number of keys to index: one more than any matching line can fail to share."""
    return (_floor_multiply(size, 2 * (1 - similarity)) + 1).cast("int")


def _min_overlap(total_size: Column, similarity: Fraction) -> Column:
    """Return the minimum number of words two lines must share to meet the similarity threshold."""
    return total_size - _floor_multiply(total_size, 1 / (1 + similarity))


def _floor_multiply(count: Column, ratio: Fraction) -> Column:
    return call_function(
        "div", count.cast("long") * ratio.numerator, lit(ratio.denominator)
    )


def _is_candidate_pair(similarity: Fraction) -> Column:
    """Check whether entries aliased `own` and `its` can be the first shared key of matching lines."""
    overlap = _min_overlap(col("own.size") + col("its.size"), similarity)
    left_slack = col("own.size") - overlap
    right_slack = col("its.size") - overlap
    same_key = col("own.key") == col("its.key")
    starts_run = coalesce(col("own.before") != col("its.before"), lit(True))
    length_filter = (left_slack >= 0) & (right_slack >= 0)
    left_position_filter = col("own.rank") <= 2 * left_slack + right_slack
    right_position_filter = col("its.rank") <= 2 * right_slack + left_slack
    return (
        same_key
        & starts_run
        & length_filter
        & left_position_filter
        & right_position_filter
    )


def _candidate_prefix_entries(
    sets: DataFrame, similarity: Fraction, save: Save
) -> DataFrame:
    """Return the few prefix entries that may produce a candidate pair.

    Each entry has a `key`, its `rank` and the preceding token in `before`. This is the only shuffle
    of all keys, and both sides of the self-join reuse it. Entries with hot keys bypass the shuffle
    and are all kept.
    """
    rank, size = col("rank"), col("size")
    token, next_token, prev_token = (
        get("prefix", rank + offset) for offset in (0, 1, -1)
    )
    prefix_ranks = explode(sequence(lit(0), _required_key_count(size, similarity) - 1))
    entries = sets.withColumn("rank", prefix_ranks).select(
        xxhash64(token, next_token).alias("key"),
        "set_id",
        size,
        rank,
        prev_token.alias("before"),
    )
    hot_keys = broadcast(save(find_skewed_keys(entries, ["key"], spread_by="set_id")))
    is_hot = xxhash64("key") == col("_hash")
    non_skewed = entries.join(hot_keys, is_hot, "left_anti")
    join_condition = (col("own.set_id") != col("its.set_id")) & _is_candidate_pair(
        similarity
    )
    matched = non_skewed.alias("own").join(
        non_skewed.alias("its"), join_condition, "left_semi"
    )
    return matched.unionByName(entries.join(hot_keys, is_hot, "left_semi"))


def _get_set_lines(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Look up the source `line` for each `set_id`."""
    refs_by_doc = sets.groupBy(_DOCUMENT).agg(
        collect_list(struct("set_id", "line_no")).alias("own")
    )
    doc_lines = texts.join(refs_by_doc, _DOCUMENT).withColumn(
        "lines", evaluate_once(split_lines("text"))
    )
    set_lines = transform(
        "own", lambda ref: struct(ref.set_id, get("lines", ref.line_no))
    )
    return doc_lines.select(
        inline(set_lines).alias("set_id", "line"), *_DOCUMENT
    ).distinct()


def _candidates(probes: DataFrame, index: DataFrame, similarity: Fraction) -> DataFrame:
    """Pair each probe `set_id` with the `earlier` sets that pass all filters."""
    total_size = col("own.size") + col("its.size")
    parity_diffs = (
        get("own.parity", i).bitwiseXOR(get("its.parity", i))
        for i in range(PARITY_WORDS)
    )
    # Each word in the symmetric difference adds at most 1 to the bitmaps' Hamming distance.
    bitmap_filter = sum(map(bit_count, parity_diffs)) <= total_size - 2 * _min_overlap(
        total_size, similarity
    )
    join_condition = (
        _is_candidate_pair(similarity)
        & bitmap_filter
        & (col("its.place") < col("own.place"))
    )
    pairs = probes.alias("own").join(index.alias("its"), join_condition)
    return pairs.select("own.set_id", col("its.set_id").alias("earlier")).distinct()


def _verify_pairs(
    pairs: DataFrame, set_lines: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the distinct `set_id` of pairs whose exact Jaccard similarity meets the threshold."""
    texts = set_lines.select("set_id", "line")
    pairs = lookup_join(
        pairs, texts.toDF("earlier", "its_line"), "earlier", spread_by="set_id"
    )
    word_sets = array(*(array_distinct(words(line)) for line in ("line", "its_line")))
    pairs = pairs.join(texts, "set_id").withColumn("both", evaluate_once(word_sets))
    left, right = col("both")[0], col("both")[1]
    min_overlap = _min_overlap(F.size(left) + F.size(right), similarity)
    return (
        pairs.filter(F.size(array_intersect(left, right)) >= min_overlap)
        .select("set_id")
        .distinct()
    )


def _rebuild_texts(rows: DataFrame) -> DataFrame:
    """Rebuild each text from its `kept` line numbers and any lines that contain no words."""
    has_id = isnotnull("doc_id")
    eligible = transform(
        "lines", lambda line, line_no: when(has_id & has_word(line), line_no)
    )
    removed = array_except(array_compact(eligible), coalesce("kept", array()))
    rows = rows.withColumn("lines", evaluate_once(split_lines("text"))).withColumn(
        "removed_lines", evaluate_once(removed)
    )
    remaining = array_except(sequence(lit(0), F.size("lines") - 1), "removed_lines")
    rebuilt = array_join(
        transform(remaining, lambda line_no: get("lines", line_no)), "\n"
    )
    return rows.withColumns(
        {
            "text": when(F.size("removed_lines") > 0, rebuilt).otherwise(col("text")),
            "n_lines": when(isnull("text"), 0).otherwise(F.size("lines")).cast("long"),
        }
    )
