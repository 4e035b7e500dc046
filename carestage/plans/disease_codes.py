"""Analytics over the disease classification sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.functions.text import jaccard, minhash, word_set, words
from carestage.plans.staging import disease_codes_model, staged_disease_codes
from carestage.sources.tables import read_table


def _codes(staged: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-empty codes."""
    c = F.col("icd_code")
    return staged.where(c.isNotNull() & (c != "")).select("icd_code").distinct()


def codes_per_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chapter: rows, categories, leaves, residual categories, codes, deepest level."""
    s = staged_disease_codes(spark, data_dir)
    code_ok = F.col("icd_code").isNotNull() & (F.col("icd_code") != "")
    return s.groupBy("chapter_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("classification_kind") == "category").cast("bigint").alias("categories"),
        F.count_if(F.col("is_leaf_node")).cast("bigint").alias("leaves"),
        F.count_if(F.col("is_residual_category")).cast("bigint").alias("residuals"),
        F.count_distinct(F.when(code_ok, F.col("icd_code"))).cast("bigint").alias("distinct_codes"),
        F.max("hierarchy_depth").alias("max_depth"),
    )


def code_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's parent, root, depth and path, from proper code prefixes.

    Every code emits its proper prefixes (one per length, so at most the
    code's length); an equi-join against the code set keeps the prefixes
    that are codes.  No pair of codes is ever compared directly.
    """
    codes = _codes(staged_disease_codes(spark, data_dir))
    prefixes = codes.select(
        "icd_code",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length("icd_code") - 1, F.lit(1))),
                lambda n: F.substring(F.col("icd_code"), 1, n),
            )
        ).alias("ancestor"),
    ).where(F.col("ancestor") != F.col("icd_code"))
    known = codes.select(F.col("icd_code").alias("ancestor"))
    links = prefixes.join(known, "ancestor")
    found = links.groupBy("icd_code").agg(
        F.array_sort(F.collect_list(F.struct(F.length("ancestor").alias("n"), F.col("ancestor").alias("a")))).alias(
            "chain"
        )
    )
    out = codes.join(found, "icd_code", "left")
    chain = F.coalesce(F.transform("chain", lambda x: x["a"]), F.array().cast("array<string>"))
    return out.select(
        "icd_code",
        F.try_element_at(chain, F.lit(-1)).alias("parent"),
        F.coalesce(F.try_element_at(chain, F.lit(1)), F.col("icd_code")).alias("root"),
        F.size(chain).cast("bigint").alias("depth"),
        F.array_join(F.concat(chain, F.array("icd_code")), " > ").alias("path"),
    ).select(
        "icd_code",
        F.when(F.col("depth") > 0, F.col("parent")).alias("parent"),
        "root",
        "depth",
        "path",
    )


def disease_title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word index over disease titles: per word, the codes whose title holds it.

    The codes list of a very common word is part of the answer, so its row
    grows with the data; everything before it is aggregated map-side.
    """
    s = staged_disease_codes(spark, data_dir)
    code_ok = F.col("icd_code").isNotNull() & (F.col("icd_code") != "")
    toks = s.select(
        F.explode(F.array_distinct(words("disease_title"))).alias("token"),
        F.when(code_ok, F.col("icd_code")).alias("code"),
    )
    return toks.groupBy("token").agg(
        F.array_sort(F.collect_set("code")).alias("codes"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def grouping_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and leaves by primary and secondary grouping with subtotals."""
    s = staged_disease_codes(spark, data_dir)
    r = s.rollup("primary_grouping", "secondary_grouping").agg(
        F.grouping_id().alias("__g"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("is_leaf_node")).cast("bigint").alias("leaves"),
    )
    level = F.when(F.col("__g") == 0, "pair").when(F.col("__g") == 1, "primary").otherwise("all")
    return r.select(level.alias("level"), "primary_grouping", "secondary_grouping", "rows", "leaves")


def title_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.8,
    bands: int = 10,
    rows_per_band: int = 4,
) -> DataFrame:
    """Pairs of distinct codes whose titles share nearly all words.

    Titles with identical word sets are grouped first (those code pairs
    have similarity 1).  Distinct word sets are then bucketed by banded
    MinHash: a pair at similarity ``s`` shares some band with probability
    ``1 - (1 - s**r)**b`` (0.995 at s = 0.8 for the defaults).  Candidates
    are verified with the exact Jaccard similarity, so every reported pair
    is a true pair with its exact score.
    """
    s = staged_disease_codes(spark, data_dir)
    code_ok = F.col("icd_code").isNotNull() & (F.col("icd_code") != "") & F.col("disease_title").isNotNull()
    rows = s.where(code_ok).select("icd_code", word_set("disease_title").alias("tokens")).distinct()
    # a title without words has no defined similarity to anything
    rows = rows.where(F.size("tokens") > 0)
    sets = rows.groupBy("tokens").agg(F.collect_set("icd_code").alias("codes"))
    sets = sets.withColumn("set_id", F.sha2(F.to_json("tokens"), 256))

    # pairs of codes carrying the same word set
    same = sets.select(F.explode("codes").alias("code_a"), "codes").select(
        "code_a", F.explode("codes").alias("code_b")
    )
    same = same.where(F.col("code_a") < F.col("code_b")).select("code_a", "code_b", F.lit(1.0).alias("similarity"))

    # candidate pairs of distinct word sets from banded MinHash
    n = bands * rows_per_band
    sig = F.array(*[minhash(F.col("tokens"), seed) for seed in range(n)])
    keyed = sets.select("set_id", sig.alias("sig"))
    band_keys = keyed.select(
        "set_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "bucket"),
    )
    a = band_keys.alias("a")
    b = band_keys.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where(F.col("a.set_id") < F.col("b.set_id"))
        .select(F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb"))
        .distinct()
    )
    left = sets.select(F.col("set_id").alias("sa"), F.col("tokens").alias("ta"), F.col("codes").alias("ca"))
    right = sets.select(F.col("set_id").alias("sb"), F.col("tokens").alias("tb"), F.col("codes").alias("cb"))
    scored = cand.join(left, "sa").join(right, "sb").withColumn("similarity", jaccard(F.col("ta"), F.col("tb")))
    close = scored.where(F.col("similarity") >= threshold)
    cross = close.select(F.explode("ca").alias("x"), "cb", "similarity").select(
        "x", F.explode("cb").alias("y"), "similarity"
    )
    cross = cross.where(F.col("x") != F.col("y")).select(
        F.least("x", "y").alias("code_a"), F.greatest("x", "y").alias("code_b"), "similarity"
    )
    pairs = same.unionByName(cross)
    return pairs.groupBy("code_a", "code_b").agg(F.max("similarity").cast("double").alias("similarity"))


def chapter_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chapter of the newest release: codes, and those that titles of other chapters cite."""
    return citations_by_chapter(disease_codes_model(read_table(spark, data_dir, "icd_11_release")))


def citations_by_chapter(staged: DataFrame) -> DataFrame:
    """Codes of each chapter, and how many of them occur in the title of another chapter's code.

    Words of titles are looked up in the set of codes.  Of the chapters that
    cite a code only the least and the greatest are kept: if both are the
    code's own chapter, no other one cites it.  A NULL chapter is one of its own.
    """
    coded = staged.where("icd_code <> ''")
    word = F.explode(F.regexp_extract_all("disease_title", F.lit("[A-Za-z0-9.]+"), F.lit(0))).alias("word")
    words = coded.select("chapter_number", word).select("chapter_number", F.btrim("word", F.lit(".")).alias("icd_code")).distinct()
    chapter = F.struct("chapter_number")
    cited = words.join(_codes(staged), "icd_code").groupBy("icd_code").agg(F.min(chapter).alias("least"), F.max(chapter).alias("greatest"))
    codes = coded.select("chapter_number", "icd_code").distinct().join(cited, "icd_code", "left")
    from_elsewhere = F.col("least").isNotNull() & ~(F.col("least").eqNullSafe(chapter) & F.col("greatest").eqNullSafe(chapter))
    counted = codes.select("chapter_number", F.lit(1).alias("code"), from_elsewhere.cast("int").alias("cited"))
    # chapters without a code count as well
    every = staged.select("chapter_number").distinct().select("chapter_number", F.lit(0).alias("code"), F.lit(0).alias("cited"))
    return counted.unionByName(every).groupBy("chapter_number").agg(F.sum("code").alias("codes"), F.sum("cited").alias("cited_codes"))
