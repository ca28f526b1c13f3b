import random
import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterhouse.llm.queries import document_shards
from meterhouse.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm import support
from tests.llm.support import collect_sorted_by_id, make_df


def reference_shard_assignments(ring, positions):
    """Yield (shard, slot) for each ring position. Positions must be sorted in ascending order."""
    nodes = ring.nodes()
    capacities = ring.capacities(len(positions))
    loads = Counter()
    for position in positions:
        node_index = bisect_left(nodes, (position,))
        while loads[shard := nodes[node_index % len(nodes)][1]] >= capacities[shard]:
            node_index += 1
        yield shard, loads[shard]
        loads[shard] += 1


def assert_balanced_and_contiguous(rows, num_shards):
    loads = Counter(row.shard for row in rows)
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard, load in loads.items() for slot in range(load)
    }


@pytest.mark.parametrize("ring", [HashRing(8), HashRing(5, virtual_nodes=2, slack=0.1)])
def test_shard_assignments_match_sequential_reference(spark, ring):
    keys_df = spark.range(0, 3003, numPartitions=5).select(
        F.xxhash64("id").alias("hash"), "id"
    )
    rows = collect_sorted_by_id(assign_shards(keys_df, ring, "id"))
    assert [(row.shard, row.slot) for row in rows] == list(
        reference_shard_assignments(ring, [row.hash for row in rows])
    )


def test_adding_shard_reassigns_few_keys():
    rng = random.Random(1)
    positions = sorted(rng.randrange(-(2**63), 2**63) for _ in range(50_000))
    before, after = (
        [
            shard
            for shard, _ in reference_shard_assignments(HashRing(num_shards), positions)
        ]
        for num_shards in (8, 9)
    )
    assert sum(map(int.__ne__, before, after)) < 0.17 * len(positions)


def test_shards_stay_balanced_with_skewed_keys_nulls_and_duplicates(spark, capsys):
    rows = (
        [(7, "same")] * 200
        + [(None, str(n)) for n in range(50)]
        + [(n, None) for n in range(53)]
    )
    input_df = support.with_conflicting_columns(
        make_df(spark, rows, "doc_id BIGINT, text STRING"), "shard"
    )
    sharded_df = assign_shards(input_df, HashRing(8))
    result = sharded_df.collect()
    assert Counter(row[:2] for row in result) == Counter(
        rows
    ) and support.preserves_conflicting_columns(result)
    assert_balanced_and_contiguous(result, 8)
    assert Counter(
        assign_shards(input_df.repartition(3), HashRing(8)).collect()
    ) == Counter(result)
    assert "Python" not in support.get_query_plan(sharded_df, capsys)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(20), HashRing(2), "id"), str(tmp_path / "shards")
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(10))


def test_computes_size_and_checksum_with_fewer_documents_than_shards(spark, tmp_path):
    texts = support.EDGE_CASE_TEXTS[:3] + support.EDGE_CASE_TEXTS[5:]
    rows = collect_sorted_by_id(
        document_shards(
            spark, support.write_corpus(tmp_path, documents=enumerate(texts))
        )
    )
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded_texts
    ]
    assert_balanced_and_contiguous(rows, 8)


def test_hash_ring_requires_at_least_one_shard():
    with pytest.raises(ValueError, match="at least one shard"):
        HashRing(0)
