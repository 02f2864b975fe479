"""Tests for the multi-hop exchange of key counts between blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fleetscope.llm.kernels.count_exchange import KEY_BITS, Hop, KeyCounts, plan_hops

NODE_BITS = 6


def partition_by_node(tables: list[pa.Table], column: str) -> list[pa.Table]:
    rows = pa.concat_tables(tables)
    return [rows.filter(pc.equal(rows[column], node)) for node in range(2**NODE_BITS)]


def exchange(
    outgoing: list[pa.Table], fan_out: int, hop: Hop, *next_hops: Hop
) -> list[KeyCounts]:
    """Return the totals each node receives, asserting fan-in and fan-out are at most ``fan_out``."""
    requests = {
        node: rows
        for node, rows in enumerate(partition_by_node(outgoing, "receiver"))
        if len(rows)
    }
    assert max(map(len, [*outgoing, *requests.values()])) <= fan_out
    node_totals = [None] * 2**NODE_BITS
    if next_hops:
        node_totals = exchange(
            [hop.relay(rows, next_hops[0]) for rows in requests.values()],
            fan_out,
            *next_hops
        )
    responses = [hop.answer(rows, node_totals[node]) for node, rows in requests.items()]
    return [hop.totals(rows) for rows in partition_by_node(responses, "sender")]


@pytest.mark.parametrize("fan_out, n_hops", [(64, 1), (16, 2), (5, 3), (2, 6)])
def test_each_block_receives_global_counts_for_its_duplicate_keys(fan_out, n_hops):
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2 ** (NODE_BITS + KEY_BITS), 5000, np.uint64)
    keys = [np.unique([pool[0], *rng.choice(pool, 5 * node)]) for node in range(50)]
    blocks = [
        KeyCounts(block_keys, rng.integers(1, 3, len(block_keys)))
        for block_keys in keys
    ]
    totals = sum(
        (Counter(dict(zip(block.keys, block.counts))) for block in blocks), Counter()
    )

    hops = plan_hops(NODE_BITS, fan_out)
    responses = exchange(
        [hops[0].send(node, block) for node, block in enumerate(blocks)], fan_out, *hops
    )
    assert len(hops) == n_hops
    for block_keys, response in zip(keys, responses):
        expected = [(key, totals[key]) for key in block_keys if totals[key] > 1]
        assert [*zip(response.keys, response.counts)] == expected


def test_large_keys_round_trip_and_counts_saturate_at_uint32_max():
    keys = np.array([0, 2**44 + 5, 2**57 - 1], np.uint64)
    hop = plan_hops(25, 8192)[0]
    received = hop.totals(hop.send(2**25 - 1, KeyCounts(keys, np.array([1, 2, 2**40]))))
    assert received.keys.tolist() == keys.tolist()
    assert received.counts.tolist() == [1, 2, 2**32 - 1]
