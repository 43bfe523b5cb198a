from collections import Counter
from random import Random

from scenebook.operators import graphs
from scenebook.session import with_options
from tests.support import values


def test_trace_to_roots_handles_long_chains_and_high_fan_out(spark):
    rng = Random(1)
    parents = {node: node - 1 for node in range(1, 400)}
    parents |= {node: rng.choice([5, 399, 1000]) for node in range(400, 600)}
    edges_df = spark.createDataFrame(
        [(node, parent, node) for node, parent in parents.items()],
        "node int, parent int, weight bigint",
    )

    def walk_to_root(node):
        root, depth, weight = node, 0, 0
        while root in parents:
            root, depth, weight = parents[root], depth + 1, weight + root
        return node, parents[node], root, depth, weight

    assert values(
        graphs.trace_to_roots(edges_df), "node", "parent", "root", "depth", "weight"
    ) == list(map(walk_to_root, parents))


def test_connected_components_match_disjoint_set_reference(spark):
    rng = Random(2)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)] + [
        ("hub", f"leaf{n}") for n in range(100)
    ]
    edges += [
        (f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(110)
    ] + [("alone", "alone")]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])

    component_by_node = dict(
        values(
            graphs.connected_components(
                spark.createDataFrame(edges, "a string, b string")
            ),
            "node",
            "component",
        )
    )
    actual = {}
    for node in expected:
        actual.setdefault(component_by_node.get(node, node), set()).add(node)
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_connected_components_returns_no_rows_without_edges(spark):
    assert graphs.connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()


def test_extend_paths_spreads_skewed_key_across_partitions_without_aqe(
    spark, small_slices
):
    parent_expr = "if(id % 3 = 0, -1, -id) AS "
    paths_df = spark.range(1, 3000).selectExpr(
        "id AS node",
        f"{parent_expr} parent",
        f"{parent_expr} root",
        "1 AS depth",
        "1 AS weight",
        "false AS done",
    )
    with with_options(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_ids = values(
            graphs.extend_paths(paths_df, paths_df, 3000).selectExpr(
                "spark_partition_id() AS task"
            ),
            "task",
        )
    assert max(Counter(partition_ids).values()) < 0.2 * len(partition_ids)
