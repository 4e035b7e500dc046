"""Mix the sources of a corpus to target weights.

Weights are given as a tree: domains, their languages, and the languages'
sources.  A branch that cannot supply its share of the tokens passes what is
missing to its siblings, and only what they cannot supply either to the
branches above.  Each source then gives a prefix of its documents in an order
that is shuffled anew for each epoch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestage.session import keep
from carestage.sources.tables import read_table

#: Name of the branch that takes what has no branch of its own.
OTHER = "*"
#: Ranges of the random order in which a source's tokens are counted.
RANGES = 1 << 16

#: Languages and sources that the default mix names; all others share a branch.
DEFAULT_WEIGHTS = {
    "crawl": (2.0, {"en": (3.0, {"src0": 1.0}), OTHER: (2.0, {OTHER: 1.0})}),
    "curated": (3.0, {lang: (w, {**{f"src{i}": 1.0 for i in range(1, 10)}, OTHER: 2.0}) for lang, w in (("en", 4.0), ("de", 1.0), ("fr", 1.0), (OTHER, 1.0))}),
}
#: Sources that belong to the domain of crawled pages.
CRAWLED = ("src0",)


@dataclass
class Branch:
    """A part of the corpus, with its weight among its siblings."""

    path: tuple[str, ...]
    weight: float
    branches: list[Branch] = field(default_factory=list)
    supply: float = 0.0  # tokens it can give, over all epochs
    budget: float = 0.0

    @classmethod
    def of(cls, weights: float | tuple | dict, path: tuple[str, ...] = ()) -> Branch:
        weight, below = (1.0, weights) if isinstance(weights, dict) else weights if isinstance(weights, tuple) else (weights, {})
        return cls(path, float(weight), [cls.of(w, (*path, name)) for name, w in below.items()])

    def leaves(self) -> list[Branch]:
        return [leaf for b in self.branches for leaf in b.leaves()] if self.branches else [self]

    def count(self, supply: dict[tuple[str, ...], float]) -> float:
        """Set how many tokens it and its branches can give, and return it; a weight of 0 gives none."""
        self.supply = sum(b.count(supply) for b in self.branches) if self.branches else supply.get(self.path, 0.0)
        return self.supply if self.weight > 0 else 0.0

    def share_out(self, budget: float) -> None:
        """Divide a budget among the branches by weight.

        Those that can't supply their share give all they have; the rest is
        divided anew among their siblings.  A branch never gets more than it
        can supply, so shortages have moved up before they reach it.
        """
        self.budget = min(budget, self.supply)
        left, open_ = self.budget, [b for b in self.branches if b.weight > 0]
        while open_:
            total = sum(b.weight for b in open_)
            short = [b for b in open_ if b.supply <= left * b.weight / total]
            for b in short or open_:
                b.share_out(b.supply if short else left * b.weight / total)
            if not short:
                break
            left -= sum(b.supply for b in short)
            open_ = [b for b in open_ if b not in short]


def _leaf(tree: Branch, columns: list[Column]) -> Column:
    """Number of the leaf that a row belongs to; NULL where the tree has none for it."""
    numbers = {leaf.path: i for i, leaf in enumerate(tree.leaves())}

    def below(branch: Branch) -> Column:
        if not branch.branches:
            return F.lit(numbers[branch.path])
        value = F.coalesce(columns[len(branch.path)], F.lit(OTHER))
        other, found = F.lit(None).cast("int"), None
        for b in branch.branches:
            if b.path[-1] == OTHER:
                other = below(b)
            else:
                found = F.when(value == b.path[-1], below(b)) if found is None else found.when(value == b.path[-1], below(b))
        return other if found is None else found.otherwise(other)

    return below(tree)


def token_budgets(tree: Branch, supply: dict[tuple[str, ...], float], total: float | None, epochs: int) -> list[Branch]:
    """The leaves with their budgets; ``total`` is what the corpus holds if not given."""
    tree.count({path: epochs * n for path, n in supply.items()})
    tree.share_out(sum(supply.values()) if total is None else total)
    return tree.leaves()


def mix_sources(docs: DataFrame, weights: dict, levels: list[Column], tokens: Column, total: float | None = None, epochs: int = 2, seed: int = 1) -> DataFrame:
    """Choose rows of ``docs`` so that their tokens follow the ``weights``.

    ``weights`` is a tree of dicts {name: weight} or {name: (weight, dict)};
    ``levels`` has the column that each level's names refer to.  The name "*"
    takes all values that have no entry of their own, NULL included; where
    there is no such entry, those rows are left out.  ``tokens`` counts a row's
    tokens; rows with none have their place in the order, but cost nothing.

    A source may be used up to ``epochs`` times, so a row can occur that often
    in the result.  Each epoch has its own order, set by ``seed``, and the last
    one ends with the row that reaches the budget.  Equal rows get equal
    places and are chosen together.  Returns the columns of ``docs``.
    """
    tree = Branch.of(weights)
    names = [f"column_{i}" for i in range(len(docs.columns))]
    # names of our own can't clash with the table's
    size, row = tokens.cast("long"), F.struct(*(docs[c].alias(n) for c, n in zip(docs.columns, names, strict=True)))
    place = F.xxhash64(*(docs[c] for c in docs.columns if c in ("doc_id", "text")))
    rows = docs.select(row.alias("row"), _leaf(tree, levels).alias("leaf"), F.coalesce(size, F.lit(0)).alias("tokens"), place.alias("place")).where("leaf IS NOT NULL")

    def in_epoch(epoch: Column) -> Column:
        return F.xxhash64("place", F.lit(seed), epoch)

    sizes = keep(rows.select("leaf", "place", "tokens"), "sizes")
    supply = {r.leaf: r.tokens for r in sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).collect()}  # a row for each leaf
    leaves = tree.leaves()
    token_budgets(tree, {leaf.path: supply.get(i, 0) for i, leaf in enumerate(leaves)}, total, epochs)
    # the last epoch of each leaf, and the tokens it gives then
    plan = [(i, int(leaf.budget // supply[i]), float(leaf.budget % supply[i])) for i, leaf in enumerate(leaves) if supply.get(i)]
    wanted = docs.sparkSession.createDataFrame(plan, "leaf int, epoch int, part double")

    # where in its order the last epoch ends: first the range, then the row
    last = sizes.join(F.broadcast(wanted), "leaf").where("part > 0").withColumn("order", in_epoch(F.col("epoch")))
    last = last.withColumn("range", F.shiftright("order", 48))
    ranges = last.groupBy("leaf", "part", "range").agg(F.sum("tokens").alias("tokens"))
    before = Window.partitionBy("leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # at most RANGES rows
    ranges = ranges.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).where("before < part AND before + tokens >= part")
    inside = last.join(F.broadcast(ranges.select("leaf", "range", "before")), ["leaf", "range"])
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("order"))
    ends = inside.withColumn("running", running).where("running >= part").groupBy("leaf").agg(F.min("order").alias("end"))
    plan = wanted.join(ends, "leaf", "left")

    chosen = rows.join(F.broadcast(plan), "leaf")
    copies = F.col("epoch") + F.when(in_epoch(F.col("epoch")) <= F.col("end"), 1).otherwise(0)
    chosen = chosen.where(copies > 0).select("row", F.explode(F.array_repeat(F.lit(1), copies)).alias("copy"))
    return chosen.select(*(F.col(f"row.{n}").alias(c) for c, n in zip(docs.columns, names, strict=True)))


def word_count(text: Column) -> Column:
    """Words of a text, without building them: ends of words."""
    return F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+"))


def mixed_documents(docs: DataFrame, weights: dict = DEFAULT_WEIGHTS, total: float | None = None) -> DataFrame:
    """``docs`` mixed by domain, language and source, counted in words."""
    domain = F.when(docs["source"].isin(*CRAWLED), "crawl").otherwise("curated")
    return mix_sources(docs, weights, [domain, docs["lang"], docs["source"]], word_count(docs["text"]), total)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the default mix, each as often as it was drawn: doc_id, lang, source and n_chars."""
    return mixed_documents(read_table(spark, sf_dir, "documents")).select("doc_id", "lang", "source", "n_chars")
