from __future__ import annotations

import random
from collections import Counter

import pytest

from tarnflow.operators.graphs import (
    find_roots,
    connected_components,
    compute_subtree_sums,
)
from tarnflow.operators.page_rank import page_rank
from tests.brute_force import exact_page_rank
from tests.comparing import assert_rows_equal
from tests.helpers import create_df

# Covers a deep chain, a wide star, a missing parent, a self-loop, and a five-node cycle with a long tail.
PARENTS = {
    0: None,
    **{node: node - 1 for node in range(1, 131)},
    **dict.fromkeys(range(200, 300), 7),
    300: 999,
    301: 300,
    400: 400,
    **{500 + node: 500 + (node + 1) % 5 for node in range(5)},
    **{node: node - 1 for node in range(505, 540)},
}


def get_ancestors(node: int) -> list[int]:
    ancestors = [node]
    while PARENTS[ancestors[-1]] in PARENTS and PARENTS[ancestors[-1]] not in ancestors:
        ancestors.append(PARENTS[ancestors[-1]])
    return ancestors


def test_find_roots_returns_last_known_ancestor_or_null_for_cycles(spark, small_pieces):
    def get_root_and_depth(ancestors: list[int]) -> tuple:
        return (
            (None, None)
            if PARENTS[ancestors[-1]] in PARENTS
            else (ancestors[-1], len(ancestors) - 1)
        )

    roots_df = find_roots(create_df(spark, PARENTS.items(), "id int, parent int"))
    assert_rows_equal(
        roots_df, [(node, *get_root_and_depth(get_ancestors(node))) for node in PARENTS]
    )


def test_subtree_sums_count_each_node_once(spark, small_pieces):
    nodes_df = create_df(
        spark,
        [(node, parent, node - 100) for node, parent in PARENTS.items()],
        "id int, parent int, w long",
    )
    expected = Counter()
    for node in PARENTS:
        expected.update(dict.fromkeys(get_ancestors(node), node - 100))
    assert_rows_equal(compute_subtree_sums(nodes_df, ["w"]), expected.items())


def test_connected_components_of_shuffled_path_star_and_pair(spark, small_pieces):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 501),
        (501, 500),
    ]
    expected = (
        [(node, 0) for node in path]
        + [(node, 300) for node in range(300, 400)]
        + [(500, 500), (501, 500)]
    )
    assert_rows_equal(
        connected_components(create_df(spark, edges, "a int, b int")), expected
    )


def test_page_rank_converges_within_tolerance_on_slowly_mixing_graph(
    spark, small_pieces
):
    chain_edges = [(node, node + 1) for node in range(60)]
    hub_edges = [edge for node in range(100, 300) for edge in ((99, node), (node, 0))]
    edges = [*chain_edges, (60, 59), *hub_edges, (99, 98)]
    ranks = {
        row.id: row.rank
        for row in page_rank(
            create_df(spark, edges, "source int, target int")
        ).collect()
    }
    assert ranks == pytest.approx(exact_page_rank(edges), rel=1e-3)
    assert sum(ranks.values()) == pytest.approx(1)
