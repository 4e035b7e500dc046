import random

from carestage.operators.graph import connected, connected_components


def test_connected_on_chains_stars_and_random_links(spark):
    rng = random.Random(4)
    chain = list(range(300))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:], strict=False)) + [(1000, i) for i in range(1001, 1400)] + [(i, 5000) for i in range(2000, 2100)]
    links += [(rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(250)] + [(7, 7), (9000, 9000), (1000, 1001)]
    root = {n: n for link in links for n in link}
    for _ in root:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
        if not changed:
            break
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}


def test_no_links(spark):
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_over_shared_keys(spark):
    """A chain of 300 rows, each sharing a key with the next."""
    nodes = spark.createDataFrame([(f"a{i:03d}",) for i in range(301)], "node string")
    edges = [(f"a{i + j:03d}", f"k{i}") for i in range(299) for j in (0, 1)]
    got = {r.node: r.component for r in connected_components(nodes, spark.createDataFrame(edges, "node string, key string")).collect()}
    assert got == {f"a{i:03d}": "a000" if i < 300 else "a300" for i in range(301)}
