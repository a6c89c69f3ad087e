"""Walks along links against a plain walk."""

from __future__ import annotations

import random

from dwellspark.operators.chains import chain_steps


def walked(links, starts):
    found = {}
    for node in starts:
        step, seen = 0, set()
        while node is not None and node not in seen:
            seen.add(node)
            found[node] = step
            node, step = links.get(node), step + 1
    return found


def test_long_chains_loops_and_single_nodes(spark):
    draw = random.Random(1)
    names = draw.sample(range(10**6), 1600)
    chain, loop, tail = names[:1000], names[1000:1030], names[1030:1037]
    links = dict(zip(chain, chain[1:])) | dict(zip(loop, loop[1:] + loop[:1]))
    links |= dict(zip(tail, [*tail[1:], tail[3]]))  # comes back to its middle
    links |= {names[1100]: names[1100], names[1200]: names[1201]}  # a page that links to itself, and one nobody starts at
    starts = [chain[0], loop[5], tail[0], names[1100], names[1300]]
    got = chain_steps(spark.createDataFrame(list(links.items()), "node bigint, next bigint"), spark.createDataFrame([(s,) for s in starts], "node bigint"))
    assert {r.node: r.step for r in got.collect()} == walked(links, starts)
    assert got.count() == 1000 + 30 + 7 + 1 + 1
