"""Connected components against a plain union-find."""

import random

from tallyspark.operators.graph import connected_components


def union_find(nodes, memberships):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for node, hub in memberships:
        by_hub.setdefault(hub, []).append(node)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"N{i:03d}" for i in range(120)]
    # a long chain that needs many propagation rounds, plus random hubs and isolated nodes
    memberships = [(nodes[i], f"chain{i}") for i in range(40)] + [(nodes[i + 1], f"chain{i}") for i in range(40)]
    memberships += [(rnd.choice(nodes[50:100]), f"h{rnd.randint(0, 15)}") for _ in range(60)]
    df = spark.createDataFrame(memberships, "node string, hub string")
    all_nodes = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(df, all_nodes).collect()}
    assert got == union_find(nodes, memberships)


def test_a_long_chain_keeps_the_plan_small(spark):
    """Guessed sizes that multiply in every round once filled the driver's memory on such a chain."""
    names = [f"N{i:03d}" for i in range(200)]
    random.Random(5).shuffle(names)
    memberships = [(name, f"h{i + end}") for i, name in enumerate(names) for end in (0, 1)]
    groups = connected_components(
        spark.createDataFrame(memberships, "node string, hub string"), spark.createDataFrame([(n,) for n in names], "node string")
    )
    assert {tuple(r) for r in groups.collect()} == {(n, "N000", 200) for n in names}
    assert groups._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 200
