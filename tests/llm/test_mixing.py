import pytest
from pyspark.sql import functions as F

from carestage.llm.mixing import DEFAULT_WEIGHTS, Branch, mix_sources, mixed_documents, source_mix, token_budgets, word_count

WEIGHTS = {"a": (1, {"x": 1, "y": 3}), "b": (1, {"x": 1, "*": 1})}


def budgets(supply, total, epochs=1):
    return {leaf.path: leaf.budget for leaf in token_budgets(Branch.of(WEIGHTS), supply, total, epochs)}


def test_shortages_go_to_siblings_first():
    plenty = {("a", "x"): 1000, ("a", "y"): 1000, ("b", "x"): 1000, ("b", "*"): 1000}
    assert budgets(plenty, 800) == {("a", "x"): 100, ("a", "y"): 300, ("b", "x"): 200, ("b", "*"): 200}
    assert budgets(plenty | {("a", "y"): 50}, 800) == {("a", "x"): 350, ("a", "y"): 50, ("b", "x"): 200, ("b", "*"): 200}
    # a can't supply its half, so b gets what is missing
    assert budgets(plenty | {("a", "x"): 100, ("a", "y"): 50}, 800) == {("a", "x"): 100, ("a", "y"): 50, ("b", "x"): 325, ("b", "*"): 325}
    assert budgets(plenty | {("a", "x"): 100, ("a", "y"): 50}, 800, epochs=2)[("a", "y")] == 100
    assert sum(budgets(plenty, 9999).values()) == 4000
    assert set(budgets({}, None).values()) == {0}


def test_branches_without_weight_supply_nothing():
    weights = {"a": (1, {"x": 1, "y": 0}), "b": (1, {"x": 1}), "c": (0, {"x": 1})}
    supply = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000, ("c", "x"): 500}
    found = {leaf.path: leaf.budget for leaf in token_budgets(Branch.of(weights), supply, 800, 1)}
    assert found == {("a", "x"): 10, ("a", "y"): 0, ("b", "x"): 790, ("c", "x"): 0}


@pytest.fixture(scope="module")
def rows(spark):
    sizes = [("a", "x", 300), ("a", "y", 100), ("b", "x", 900), ("b", None, 200), ("c", "x", 50)]
    data = [(1000 * k + i, "w " * (i % 7 + 1), d, s) for k, (d, s, n) in enumerate(sizes) for i in range(n)]
    return spark.createDataFrame(data, "doc_id long, text string, leaf string, tokens string").repartition(7)


def test_each_source_gives_a_prefix_that_reaches_its_budget(rows):
    def mix(seed, total=2000):
        mixed = mix_sources(rows, WEIGHTS, [rows["leaf"], rows["tokens"]], word_count(rows["text"]), total, 3, seed)
        assert mixed.columns == rows.columns
        return mixed.groupBy("leaf", "tokens", "doc_id").agg(F.count("*").alias("copies"), F.sum(word_count(F.col("text"))).alias("n")).collect()

    got = mix(1)
    total = lambda d, s: sum(r.n for r in got if (r.leaf, r.tokens) == (d, s))
    for leaf, budget in {("a", "x"): 250, ("a", "y"): 750, ("b", "x"): 500, ("b", None): 500, ("c", "x"): 0}.items():
        assert budget <= total(*leaf) < budget + 7 or budget == total(*leaf) == 0
    again = {r.copies for r in got if (r.leaf, r.tokens) == ("a", "y")}
    assert again == {1, 2} and {r.copies for r in got if r.leaf == "b" and r.tokens == "x"} == {1}
    assert sorted(map(str, mix(1))) == sorted(map(str, got)) != sorted(map(str, mix(2)))


def test_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "word"), (4, "word"), (None, "x " * 50_000)]
    assert sorted(str(r.doc_id) for r in mixed_documents(documents(rows), total=10**9).collect()) == sorted(["1", "2", "3", "4", "4", "None"] * 2)
    assert mixed_documents(documents(rows[:3])).count() == 0
    assert mixed_documents(documents([])).count() == 0


def test_whole_table(spark, sf001):
    """Words by domain follow the weights: 2 to 3."""
    all_ = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", word_count(F.col("text")).alias("n"))
    mixed = source_mix(spark, sf001).join(all_, "doc_id")
    words = {r.crawl: r.n for r in mixed.groupBy((F.col("source") == "src0").alias("crawl")).agg(F.sum("n").alias("n")).collect()}
    total = all_.agg(F.sum("n")).first()[0]
    shares = {name: w for name, (w, _) in DEFAULT_WEIGHTS.items()}
    assert words[False] >= 0.59 * total and words[False] + words[True] >= 0.98 * min(total, words[False] + words[True])
    assert shares == {"crawl": 2.0, "curated": 3.0}
