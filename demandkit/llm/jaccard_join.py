"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

A single tree over the corpus would not fit on one machine, so candidate texts are bucketed by
signature (the `cell` column), with no false negatives. Each bucket is indexed with a `CountRTree`
and searched, and the pairs that pass the bound are verified. Only enough edges to connect each
component are emitted, so a large group of duplicates never produces all of its pairs.

A large bucket is split into tiles that each include the bucket's leader. Members that their tile
did not connect to the leader (unattached members) are then compared with all other members, tile by
tile. If there are many of them, as with templated text, they are first re-bucketed by their rarest
shingles, which prunes most of them.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from demandkit.functions.batches import to_list_array
from demandkit.llm.columns import (
    WORD_PATTERN,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from demandkit.llm.components import connected_components
from demandkit.llm.count_tree import find_component_roots
from demandkit.llm.screening import bloom_filter_join
from demandkit.llm.shingles import JaccardSimilarity
from demandkit.llm.workers import find_runs, text_udf, rebatch_by_tile
from demandkit.session import prepare_for_skew_join, task_count
from demandkit.sources.folders import Scratch, materialize

# Approximate maximum number of texts per tile, regardless of text length.
_TEXTS_PER_TILE = 200
# Paired tiles may be larger by this factor, which reduces how many times each text is shuffled.
_PAIRED_TILE_FACTOR = 8
# Re-bucket when a bucket's unattached members fill more tiles than this. Affects performance only.
_MAX_UNATTACHED_TILES = 2


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = 300_000,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and component_size for every input row.

    Groups are the connected components of the similarity graph, identified by their smallest
    doc_id. A text that is null or has no words has no shingles and matches nothing. Rows are
    matched on text only, so null and duplicate ids don't affect grouping; a group with only null
    ids has a null component_id. Other columns are ignored. `tile_shingles` only affects task size.
    """
    rows = pack_columns(docs, ["doc_id", "text"], owner=_row_key())
    with Scratch(docs.sparkSession, "near-copies") as scratch:
        sketches = scratch.write(_compute_sketches(rows, similarity))
        candidates = scratch.write(_find_candidates(sketches))
        clustered = _cluster_candidates(
            rows, candidates, similarity, tile_shingles, scratch
        )
        singletons = sketches.join(candidates, "owner", "left_anti").selectExpr(
            "doc_id", "n_shingles", "doc_id AS component_id", "1L AS component_size"
        )
        candidate_groups = clustered.select(
            "row.doc_id", "n_shingles", "component_id", "component_size"
        )
        return materialize(singletons.union(candidate_groups))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = 300_000,
) -> DataFrame:
    """Keep the first row by doc_id (nulls last) of each `find_near_duplicate_groups` group.

    All columns are preserved. Ties on doc_id are broken by a digest of the text. Rows whose text
    has no words are always kept.
    """
    rows = pack_columns(docs, owner=_row_key())
    with Scratch(docs.sparkSession, "near-copies") as scratch:
        sketches = scratch.write(_compute_sketches(rows, similarity))
        candidates = materialize(_find_candidates(sketches))
        scratch.release(sketches)
        first_row = min_by("row", struct(isnull("row.doc_id"), "row.doc_id", "digest"))
        clustered = _cluster_candidates(
            rows, candidates, similarity, tile_shingles, scratch
        )
        representatives = materialize(
            clustered.groupBy("label").agg(first_row.alias("row"))
        )
    flagged_candidates = candidates.withColumn("is_suspect", lit(True))
    singletons = bloom_filter_join(rows, flagged_candidates, "owner", "left").filter(
        "is_suspect IS NULL"
    )
    return unpack_columns(singletons).union(unpack_columns(representatives))


def _row_key() -> Column:
    """Return a compact join key, null for texts without words. Collisions only add candidates."""
    return when(col("text").rlike(WORD_PATTERN), coalesce("doc_id", xxhash64("text")))


def _compute_sketches(rows: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    sketch = _sketch(
        text_or_empty("row.text").cast("binary"), similarity=similarity, whole=False
    )
    sketched = rows.select("row.doc_id", "owner", sketch.alias("sketch"))
    return sketched.select(
        "doc_id",
        "owner",
        "sketch.n_shingles",
        flatten("sketch.lists").alias("signatures"),
    )


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return the row keys (`owner`) with a shared prefix signature. No other row can match."""
    unique_signatures = (
        sketches.select("owner", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), count("*").alias("n"))
        .filter("n = 1")
        .select("owner", lit(-1))
    )
    signature_counts = sketches.select("owner", F.size("signatures").alias("n"))
    shared_counts = (
        signature_counts.union(unique_signatures)
        .groupBy("owner")
        .agg(F.sum("n").alias("n"))
    )
    return shared_counts.filter("n > 0").select("owner")


def _cluster_candidates(
    rows: DataFrame,
    candidates: DataFrame,
    similarity: JaccardSimilarity,
    tile_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Label candidate rows with their connected component. Exact duplicates share one node."""
    candidate_rows = scratch.write(
        bloom_filter_join(rows, candidates, "owner").select(
            "row", unhex(sha2("row.text", 256)).alias("digest")
        )
    )
    nodes = scratch.write(
        candidate_rows.groupBy("digest", col("row.text").cast("binary").alias("text"))
        .agg(F.min("row.doc_id").alias("first_id"), count("*").alias("n_rows"))
        .withColumn("sketch", _sketch("text", similarity=similarity, whole=True))
        .select(monotonically_increasing_id().alias("node"), "*", "sketch.*")
        .drop("sketch")
    )
    edges = _find_edges(
        _signature_buckets(nodes, scratch), nodes, similarity, tile_shingles, scratch
    )
    node_stats = nodes.select("node", "digest", "first_id", "n_rows", "n_shingles")
    labelled = scratch.write(connected_components(node_stats, edges, scratch))
    components = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id"), F.sum("n_rows").alias("component_size")
    )
    return candidate_rows.join(
        labelled.join(prepare_for_skew_join(components), "label"), "digest"
    )


def _signature_buckets(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Bucket nodes with `_group_postings_by_leader` so that every similar pair shares a bucket.

    Each node keeps only its rarest signatures, so a passage common to many texts doesn't put them
    in the same bucket.
    """
    postings = (
        nodes.select("node", "n_shingles", "n_needed", explode("lists").alias("list"))
        .withColumn("n_groups", F.size("list"))
        .withColumn("signature", explode("list"))
        .drop("list")
    )
    frequencies = scratch.write(
        postings.groupBy("signature").count().filter("count > 1")
    )
    list_window = Window.partitionBy("node", "n_groups")
    reverse_rank = row_number().over(list_window.orderBy(desc("count"), "signature"))
    # Signatures dropped by the join are unique, so they rank ahead of all the remaining ones.
    rarest_postings = scratch.write(
        postings.join(frequencies, "signature")
        .withColumn("rank", col("n_groups") - reverse_rank + 1)
        .withColumn("commonness", F.sum("count").over(list_window) / col("n_groups"))
        .filter("rank <= n_needed")
        .selectExpr(
            "signature", "node", "n_shingles", "commonness", "true AS may_be_smaller"
        )
    )
    return _group_postings_by_leader(rarest_postings, scratch)


def _prefix_filter_buckets(
    nodes: DataFrame, similarity: JaccardSimilarity, scratch: Scratch
) -> DataFrame:
    """Like `_signature_buckets`, but with a positional prefix filter on shingles (Xiao et al., 2008).

    With shingles sorted rarest first, the overlap of two sets is limited to the suffix starting at
    their first common shingle. This bounds the size of any set that can match at that position, so
    a text with too many unique shingles is not assigned to any bucket.
    """
    percent = similarity.percent
    shingle_sets = nodes.select(
        "node", "n_shingles", _shingles("text", similarity=similarity).alias("set")
    )
    postings = shingle_sets.selectExpr(
        "node", "n_shingles", "explode(set) AS signature"
    )
    frequencies = scratch.write(
        postings.groupBy("signature").count().filter("count > 1")
    )
    node_window = Window.partitionBy("node")
    prefixes = scratch.write(
        postings.join(frequencies, "signature")
        .withColumn(
            "n_left", row_number().over(node_window.orderBy(desc("count"), "signature"))
        )
        .withColumn("commonness", F.sum("count").over(node_window) / col("n_shingles"))
        .filter(f"100L * n_left >= {percent} * n_shingles")
        .withColumn(
            "max_partner", expr(f"n_left * {100 + percent}L DIV {percent} - n_shingles")
        )
    )
    size_bounds = prefixes.groupBy("signature").agg(
        F.min("n_shingles").alias("smallest"), F.max("max_partner").alias("largest")
    )
    eligible_postings = (
        prefixes.join(prepare_for_skew_join(size_bounds), "signature")
        .filter("max_partner >= smallest AND n_shingles <= largest")
        .withColumn("may_be_smaller", expr("max_partner >= n_shingles"))
    )
    return _group_postings_by_leader(scratch.write(eligible_postings), scratch)


def _group_postings_by_leader(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Group postings into buckets, returning (cell, node, n_shingles, may_be_smaller) rows.

    At least one node of every similar pair has `may_be_smaller` set. Signatures with the same
    leader are merged into one bucket, so each node belongs to few buckets. The leader is the node
    with the most frequent signatures, since it is the most likely to match all the others.
    """
    leader = F.max(struct("commonness", "node"))["node"].alias("cell")
    leaders = (
        postings.groupBy("signature").agg(leader, count("*").alias("n")).filter("n > 1")
    )
    members = postings.join(prepare_for_skew_join(leaders), "signature").groupBy(
        "cell", "node", "n_shingles"
    )
    return scratch.write(members.agg(bool_or("may_be_smaller").alias("may_be_smaller")))


def _find_edges(
    buckets: DataFrame,
    nodes: DataFrame,
    similarity: JaccardSimilarity,
    tile_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Return (one, other) edges with the same connected components as the full similarity graph."""
    n_tasks, results = task_count(nodes), []
    load = greatest(col("n_shingles") / tile_shingles, lit(1 / _TEXTS_PER_TILE))

    def run_search(assignments: DataFrame) -> DataFrame:
        results.append(
            scratch.write(_find_tile_roots(assignments, nodes, similarity, n_tasks))
        )
        return results[-1]

    def run_leader_pass(buckets: DataFrame) -> DataFrame:
        """Search each bucket once and return the members of the buckets that remain unresolved."""
        n_tiles = least(ceil(F.sum(load)), count("*") - 1).alias("n_tiles")
        large_buckets = scratch.write(
            buckets.groupBy("cell").agg(n_tiles).filter("n_tiles > 1")
        )
        n_tiles = coalesce("n_tiles", lit(1))
        is_leader = col("node") == col("cell")
        partitions = when(is_leader, sequence(lit(0), n_tiles - 1)).otherwise(
            array(_node_partition(n_tiles))
        )
        tile_roots = run_search(
            buckets.join(large_buckets, "cell", "left")
            .select("*", explode(partitions).alias("part"), is_leader.alias("attached"))
            .withColumn("tile", xxhash64("cell", "part"))
        )
        unattached_load = (
            tile_roots.filter("NOT attached")
            .groupBy("cell")
            .agg(F.sum(load).alias("loose_tiles"))
        )
        unresolved_buckets = prepare_for_skew_join(
            unattached_load.join(large_buckets, "cell", "left_semi")
        )
        return scratch.write(
            tile_roots.drop("root").distinct().join(unresolved_buckets, "cell")
        )

    members = run_leader_pass(buckets)
    to_pair, to_rebucket = (
        members.filter(f"loose_tiles {op} {_MAX_UNATTACHED_TILES}")
        for op in ("<=", ">")
    )
    remaining = [to_pair]
    if not to_rebucket.isEmpty():
        rebucket_nodes = nodes.join(to_rebucket, "node", "left_semi").repartition(
            n_tasks, "node"
        )
        remaining.append(
            run_leader_pass(
                _prefix_filter_buckets(
                    scratch.write(rebucket_nodes), similarity, scratch
                )
            )
        )
    for members in remaining:
        if not members.isEmpty():
            run_search(_assign_pair_tiles(members, load, n_tasks))
    all_roots = functools.reduce(DataFrame.union, results)
    return all_roots.select(col("node").alias("one"), col("root").alias("other"))


def _find_tile_roots(
    assignments: DataFrame,
    nodes: DataFrame,
    similarity: JaccardSimilarity,
    n_tasks: int,
) -> DataFrame:
    """Return each node's component root within its tile, and whether that root is attached."""
    return (
        assignments.select("tile", "cell", "node", "may_be_smaller", "attached")
        .join(nodes.select("node", "n_shingles", "text"), "node")
        .repartition(n_tasks, "tile")
        .sortWithinPartitions("tile", "attached")
        .mapInArrow(
            functools.partial(_search_tiles, similarity=similarity),
            """cell long, node long, n_shingles long, may_be_smaller boolean,
               root long, attached boolean""",
        )
    )


def _assign_pair_tiles(members: DataFrame, load: Column, n_tasks: int) -> DataFrame:
    """Assign a bucket's members to tiles so each probe node shares a tile with every other member.

    Every missing edge has an unattached endpoint and an endpoint with `may_be_smaller` set. Either
    set of nodes can therefore be the probe side, and each bucket uses the smaller set.
    """

    def count_partitions(condition: Column) -> Column:
        total_load = zeroifnull(F.sum(when(condition, least(load, lit(1)))))
        min_partitions = least(ceil(total_load), lit(math.isqrt(2 * n_tasks)))
        return greatest(ceil(total_load / _PAIRED_TILE_FACTOR), min_partitions)

    probe_filters = [~col("attached"), col("may_be_smaller")]
    plans = (
        array(count_partitions(cond), count_partitions(~cond), lit(i))
        for i, cond in enumerate(probe_filters)
    )
    bucket_plans = members.groupBy("cell").agg(least(*plans).alias("plan"))
    n_probe_parts, n_other_parts, filter_index = (col("plan")[i] for i in range(3))
    is_probe = when(filter_index == 0, probe_filters[0]).otherwise(probe_filters[1])
    partition = when(is_probe, _node_partition(n_probe_parts)).otherwise(
        n_probe_parts + _node_partition(n_other_parts)
    )
    last_partner = when(is_probe, n_probe_parts + n_other_parts - 1).otherwise(
        n_probe_parts - 1
    )
    tile_id = xxhash64("cell", least("part", "partner"), greatest("part", "partner"))
    return (
        members.join(
            prepare_for_skew_join(bucket_plans.filter(n_probe_parts > 0)), "cell"
        )
        .withColumn("part", partition)
        .withColumn("partner", explode(sequence(lit(0), last_partner)))
        .filter((col("part") != col("partner")) | (n_probe_parts + n_other_parts == 1))
        .withColumn("tile", tile_id)
    )


def _node_partition(n_partitions: Column) -> Column:
    return pmod(xxhash64("node"), n_partitions)


@text_udf("n_shingles long, n_needed long, lists array<array<long>>")
def _sketch(texts: pa.Array, similarity: JaccardSimilarity, whole: bool) -> pa.Array:
    """Compute each text's signature lists, truncated to the required prefix unless `whole` is set."""
    sizes = []
    n_lists = []
    signature_lists = [np.empty(0, np.int64)]
    for text in texts:
        shingles = similarity.shingles(text.as_py())
        prefix_length = None if whole else similarity.max_difference(len(shingles)) + 1
        signatures = [
            hashes[:prefix_length].copy() for hashes in similarity.signatures(shingles)
        ]
        sizes.append(len(shingles))
        n_lists.append(len(signatures))
        signature_lists += signatures
    nested_lists = to_list_array(
        to_list_array(
            np.concatenate(signature_lists), list(map(len, signature_lists[1:]))
        ),
        n_lists,
    )
    sizes = np.array(sizes, np.int64)
    columns = [sizes, similarity.max_difference(sizes) + 1, nested_lists]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "n_needed", "lists"])


@text_udf("array<long>")
def _shingles(texts: pa.Array, similarity: JaccardSimilarity) -> pa.Array:
    shingle_sets = [similarity.shingles(text.as_py()).view(np.int64) for text in texts]
    return to_list_array(np.concatenate(shingle_sets), list(map(len, shingle_sets)))


def _search_tiles(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for assignments in rebatch_by_tile(batches, "text", 1 << 22):
        texts, attached = (
            assignments["text"].to_numpy(),
            assignments["attached"].to_numpy(),
        )
        roots = np.empty(len(assignments), np.intp)
        for start, size in zip(*find_runs(assignments["tile"].to_numpy())):
            tile = slice(start, start + size)
            shingle_sets = [similarity.shingles(text) for text in texts[tile]]
            roots[tile] = start + find_component_roots(
                shingle_sets, size - attached[tile].sum(), similarity
            )
        yield from (
            assignments.select(["cell", "node", "n_shingles", "may_be_smaller"])
            .append_column("root", assignments["node"].take(roots))
            .append_column("attached", assignments["attached"].take(roots))
            .to_batches()
        )
