import random
from collections import deque

import pytest

from kerbline.operators.graph import connected_components, hops_from
from kerbline.storage import glob_paths
from tests.comparing import to_multiset

SIZE = 300


def compute_hop_distances(
    edges: list[tuple[int, int]], origins: list[int]
) -> dict[int, int]:
    hops = dict.fromkeys(origins, 0)
    queue = deque(origins)
    while queue:
        node = queue.popleft()
        for neighbour in {
            a + b - node for a, b in edges if node in (a, b)
        } - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def tangle() -> list[tuple[int, int]]:
    """Build a graph with a hub, shuffled chain, self-loops, duplicate and random edges, and isolated nodes."""
    rng = random.Random(1)
    chain = rng.sample(range(100, 120), 20)
    random_edges = [
        (rng.randrange(150, 290), rng.randrange(150, 290)) for _ in range(90)
    ]
    return [
        *((0, spoke) for spoke in range(100)),
        *zip(chain, chain[1:]),
        *random_edges,
        (5, 0),
    ]


@pytest.fixture
def graph(frame):
    def build_graph(edges):
        nodes_df = frame("node int", *((node,) for node in range(SIZE)))
        return nodes_df, frame("node int, neighbour int", *edges)

    return build_graph


@pytest.mark.parametrize("edges", [tangle(), []], ids=["tangle", "no edges"])
def test_connected_components_match_reference_bfs(graph, workspace, edges):
    reachable = {node: compute_hop_distances(edges, [node]) for node in range(SIZE)}
    expected = [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]
    assert to_multiset(connected_components(*graph(edges), workspace)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("edges", "origins"),
    [
        (tangle(), [7, 7, 105, 200, 299]),
        ([(node, node + 1) for node in range(16)], [0]),
        (tangle(), []),
    ],
    ids=["tangle", "chain", "no origins"],
)
def test_hop_distances_match_reference_bfs(frame, graph, workspace, edges, origins):
    expected = compute_hop_distances(edges, origins)
    hops_df = hops_from(frame("node int", *zip(origins)), *graph(edges), workspace)
    assert to_multiset(hops_df) == to_multiset(
        (node, expected.get(node)) for node in range(SIZE)
    )
    num_levels = max(expected.values(), default=-1) + 1
    step_paths = glob_paths(workspace.spark, workspace.path("steps/*"))
    assert (
        len(step_paths) == 1 + num_levels + 1
    ), "the edges, each level, and the first empty one"
