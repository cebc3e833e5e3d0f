"""Test load balance, rebalancing and slot assignment in weighted hierarchical hash sharding."""

import math
import struct
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from demandkit.llm import queries
from demandkit.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    has_native_plan,
    prose,
)

N_KEYS = 40_000


def collect_shard_assignments(spark, *layouts):
    shard_cols = (
        shard_for_key(col("id"), layout).alias(f"s{k}")
        for k, layout in enumerate(layouts)
    )
    return spark.range(N_KEYS).select(*shard_cols).collect()


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_keys_are_distributed_in_proportion_to_shard_weights(spark):
    layout = [
        Shard(0, 0, 0, 1),
        Shard(1, 0, 0, 3),
        Shard(2, 0, 1, 2),
        Shard(3, 1, 0, 4),
    ]
    layout.append(Shard(4, 1, 0, 30, in_service=False))
    counts = Counter(row.s0 for row in collect_shard_assignments(spark, layout))
    shares = [counts[shard_id] / N_KEYS for shard_id in range(5)]
    assert shares == pytest.approx([0.1, 0.3, 0.2, 0.4, 0], abs=0.01)


def test_adding_a_shard_moves_only_its_share_of_keys(spark):
    rows = collect_shard_assignments(
        spark, build_uniform_layout(40), build_uniform_layout(41)
    )
    assert set(Counter(row.s0 for row in rows).values()) <= set(range(870, 1130))
    moved = [row.s1 for row in rows if row.s0 != row.s1]
    assert set(moved) == {40} and len(moved) == pytest.approx(N_KEYS / 41, rel=0.12)


@pytest.mark.parametrize("n_shards, shape", [(48, ()), (1000, (4, 25, 10))])
def test_adding_a_region_to_a_full_tree_moves_only_its_share_of_keys(
    spark, n_shards, shape
):
    rows = collect_shard_assignments(
        spark,
        build_uniform_layout(n_shards, *shape),
        build_uniform_layout(n_shards + 1, *shape),
    )
    assert {row.s0 for row in rows} == set(range(n_shards))
    moved = [row.s1 for row in rows if row.s0 != row.s1]
    expected_moves = N_KEYS / (n_shards + 1)
    assert set(moved) == {n_shards} and abs(
        len(moved) - expected_moves
    ) < 4 * math.sqrt(expected_moves)


def test_assignments_match_reference_tree_traversal(spark):
    layout = [
        replace(shard, weight=1 + shard.number % 5)
        for shard in build_uniform_layout(60)
    ]
    shards_by_path = {
        f"/{shard.region}/{shard.rack}/{shard.number}": shard for shard in layout
    }
    weights, children = Counter(), defaultdict(set)
    for path, shard in shards_by_path.items():
        while path:
            weights[path] += shard.weight
            children[path.rpartition("/")[0]].add(path)
            path = path.rpartition("/")[0]

    def get_expected_shard(key):
        def rendezvous_score(path, attempt):
            digest = 42
            for part in (
                *map(struct.pack, ["<i", "<q", "<i"], [0, key, attempt]),
                path.encode(),
            ):
                digest = xxh64_intdigest(part, digest)
            return -math.log(((digest >> 12) + 0.5) / 2**52) / weights[path]

        def find_in_service_shard(region):
            total_score, attempt = 0, 0
            while True:
                attempt += 1
                total_score, node = (
                    total_score + rendezvous_score(region, attempt),
                    region,
                )
                while children[node]:
                    node = min(
                        (rendezvous_score(child, attempt), child)
                        for child in children[node]
                    )[1]
                if shards_by_path[node].in_service:
                    return total_score, shards_by_path[node].number

        return min(map(find_in_service_shard, children[""]))[1]

    actual = spark.range(500).select(shard_for_key(col("id"), layout)).collect()
    assert [shard for (shard,) in actual] == list(map(get_expected_shard, range(500)))


def test_null_text_has_same_size_and_checksum_as_empty_text(spark, tmp_path):
    make_documents(spark, [None, ""]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.shard_placement(spark, str(tmp_path), n_shards=48).collect()
    assert [(row.size, row.text_crc32) for row in rows] == [(16, 0)] * 2


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it(spark):
    layout = build_uniform_layout(48)
    paths = {shard.number: (shard.region, shard.rack, shard.number) for shard in layout}
    reweighted_layout = [
        replace(shard, weight=5) if shard.number == 7 else shard for shard in layout
    ]
    moves = {
        (paths[a], paths[b])
        for a, b in collect_shard_assignments(spark, layout, reweighted_layout)
        if a != b
    }
    assert moves
    for before, after in moves:
        divergence_depth = (
            next(level for level in range(3) if before[level] != after[level]) + 1
        )
        assert after[:divergence_depth] == paths[7][:divergence_depth]


def test_assigns_and_writes_edge_case_long_and_duplicate_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(50_000, 1), *["same"] * 60, *map(str, range(60))]
    ids = [*range(7), *[99] * 60, *[None] * 60]
    docs_df = make_documents(spark, texts, ids, Shard=texts, offset=ids, part=texts)
    assigned_df = assign_shards(docs_df, build_uniform_layout(5), tie_break=["text"])
    assert assigned_df.columns == ["doc_id", "text", "offset", "part", "shard", "slot"]
    rows = assigned_df.collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(set(ids))
    assert_contiguous_slots(rows)
    reassigned_df = assign_shards(
        docs_df.repartition(5), build_uniform_layout(5), tie_break=["text"]
    )
    write_shards(reassigned_df, str(tmp_path / "shards"), rows_per_file=50)
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns)
    assert set(stored_df.collect()) == set(rows)
    assert (
        assign_shards(make_documents(spark, []), build_uniform_layout(5)).collect()
        == []
    )


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [Shard(0, 0, 0, 0)],
        [Shard(0, 0, 0), Shard(0, 1, 0)],
        [Shard(0, 0, 0, 1, False)],
    ],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)


def test_shard_placement_on_full_table(spark, larger_dir):
    result_df = queries.shard_placement(spark, larger_dir)
    assert has_native_plan(result_df)
    rows = collect_sorted_by_id(result_df)
    assert {row.shard for row in rows} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
    assert_contiguous_slots(rows)
    texts = [
        doc.text.encode()
        for doc in collect_sorted_by_id(queries.read_table(spark, larger_dir))
    ]
    assert [row[1:4] for row in rows] == [
        (len(t) + 16, zlib.crc32(t), "key") for t in texts
    ]
