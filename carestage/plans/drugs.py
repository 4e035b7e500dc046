"""Analytics over the prescription drug feed.

Most jobs start from :func:`current_rows`: the staged feed with the real
geography kept, reduced to the latest delivery of each drug in each
geography.  National rows have ``geo_level = 'National'``; state rows have
``geo_level = 'State'`` and name the state in ``geo_desc``.  Summing both
levels double counts, which :func:`national_state_reconciliation` shows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestage import functions as cf
from carestage.operators.latest import latest_per_key
from carestage.operators.ranking import group_median, rank_within_groups, top_k_within_groups
from carestage.plans.staging import prescription_columns
from carestage.session import ensure_checkpoint_dir
from carestage.schemas import DRUG_BUSINESS_KEY, DRUG_VALUE_COLUMNS, EXTRACTED_AT, RAW_ID
from carestage.sources.tables import read_table

NATIONAL = "National"
STATE = "State"

# Drug classes: name -> staged flag column.  "unclassified" holds the rest.
DRUG_CLASSES = (
    ("antibiotic", "is_antibiotic_drug"),
    ("opioid", "is_opioid_drug"),
    ("long_acting_opioid", "is_long_acting_opioid"),
    ("antipsychotic", "is_antipsychotic_drug"),
)
UNCLASSIFIED = "unclassified"

CURRENT_COLUMNS = (
    "geo_level",
    "geo_desc",
    "drug_id",
    "brnd_name",
    "gnrc_name",
    "tot_clms",
    "tot_benes",
    "tot_prscrbrs",
    "tot_30day_fills",
    "tot_drug_cst",
    "lis_bene_cst_shr",
    "nonlis_bene_cst_shr",
    "ge65_tot_clms",
    "ge65_tot_drug_cst",
    "is_antibiotic_drug",
    "is_opioid_drug",
    "is_long_acting_opioid",
    "is_antipsychotic_drug",
    "is_ge65_suppressed",
    RAW_ID,
    EXTRACTED_AT,
)


def staged_with_geography(raw: DataFrame) -> DataFrame:
    """Staged drug rows plus the trimmed geography that staging drops."""
    return raw.select(
        F.col(RAW_ID),
        F.col(EXTRACTED_AT),
        cf.trim_spaces("prscrbr_geo_lvl").alias("geo_level"),
        cf.trim_spaces("prscrbr_geo_desc").alias("geo_desc"),
        *prescription_columns(),
    )


CURRENT_KEY = ("geo_level", "geo_desc", "drug_id")


def current_rows_of(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest delivery per (geo_level, geo_desc, drug_id); NULL drug ids dropped.

    ``columns`` limits the carried columns to what the caller needs (the key
    and the audit columns are always kept), so the shuffle that picks the
    latest delivery moves only those bytes.
    """
    keep = [c for c in CURRENT_COLUMNS if columns is None or c in columns or c in CURRENT_KEY or c in (RAW_ID, EXTRACTED_AT)]
    staged = staged_with_geography(raw).where(F.col("drug_id").isNotNull()).select(*keep)
    latest = latest_per_key(staged, list(CURRENT_KEY), [EXTRACTED_AT, RAW_ID])
    return latest.select(*keep)


def current_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return current_rows_of(read_table(spark, data_dir, "medicare_data"), columns)


def national(df: DataFrame) -> DataFrame:
    return df.where(F.col("geo_level") == NATIONAL)


def latest_national(current: DataFrame) -> DataFrame:
    """One national row for each drug: the latest, as padded geography names can leave several."""
    return latest_per_key(national(current), ["drug_id"], [EXTRACTED_AT, RAW_ID])


def states(df: DataFrame) -> DataFrame:
    return df.where(F.col("geo_level") == STATE)


def _sum0(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0))


# ---------------------------------------------------------------- jobs


def current_drug_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cleaned rows: the latest delivery of each drug in each geography."""
    return current_rows(spark, data_dir)


def national_state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """National claims next to the sum of the drug's state rows, per drug."""
    cur = current_rows(spark, data_dir, ["tot_clms"])
    is_nat = F.col("geo_level") == NATIONAL
    is_state = F.col("geo_level") == STATE
    per_drug = cur.where(is_nat | is_state).groupBy("drug_id").agg(
        F.count_if(is_nat).alias("__nat_rows"),
        F.max(F.when(is_nat, F.struct(EXTRACTED_AT, RAW_ID, "tot_clms")))["tot_clms"].alias("national_claims"),
        F.sum(F.when(is_state, F.col("tot_clms"))).alias("state_claims"),
        F.count_if(is_state).alias("state_rows"),
        F.sum("tot_clms").alias("mixed_total"),
    )
    return per_drug.where(F.col("__nat_rows") > 0).select(
        "drug_id",
        F.col("national_claims").cast("bigint"),
        F.col("state_claims").cast("bigint"),
        F.col("state_rows").cast("bigint"),
        (F.col("national_claims") - F.col("state_claims")).cast("bigint").alias("difference"),
        F.col("mixed_total").cast("bigint"),
    )


def top_drugs_by_cost(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The ``limit`` national drugs with the highest total drug cost."""
    nat = latest_national(current_rows(spark, data_dir, ["brnd_name", "gnrc_name", "tot_drug_cst", "tot_clms"]))
    nat = nat.where(F.col("tot_drug_cst").isNotNull())
    top = nat.orderBy(F.col("tot_drug_cst").desc(), F.col("drug_id").asc()).limit(limit)
    w = Window.orderBy(F.col("tot_drug_cst").desc(), F.col("drug_id").asc())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "drug_id",
        "brnd_name",
        "gnrc_name",
        "tot_drug_cst",
        "tot_clms",
        F.when(F.col("tot_clms") != 0, F.col("tot_drug_cst") / F.col("tot_clms")).alias("cost_per_claim"),
    )


def class_labels() -> F.Column:
    """Drug classes of a staged row; ``unclassified`` when no class flag is true."""
    labels = [F.when(F.col(flag), F.lit(name)) for name, flag in DRUG_CLASSES]
    present = F.filter(F.array(*labels), lambda x: x.isNotNull())
    return F.when(F.size(present) > 0, present).otherwise(F.array(F.lit(UNCLASSIFIED)))


def drug_class_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """National claims and cost per drug class and each class's share of cost."""
    nat = national(current_rows(spark, data_dir, ["tot_clms", "tot_drug_cst", *[f for _, f in DRUG_CLASSES]]))
    all_label = "__all"
    exploded = nat.select(
        F.explode(F.concat(class_labels(), F.array(F.lit(all_label)))).alias("drug_class"),
        "tot_clms",
        "tot_drug_cst",
    )
    per_class = exploded.groupBy("drug_class").agg(
        F.count(F.lit(1)).alias("drugs"),
        _sum0("tot_clms").alias("claims"),
        F.sum("tot_drug_cst").alias("cost"),
    )
    spark_ = nat.sparkSession
    names = [n for n, _ in DRUG_CLASSES] + [UNCLASSIFIED, all_label]
    classes = spark_.createDataFrame([(n,) for n in names], "drug_class string")
    full = classes.join(per_class, "drug_class", "left")
    total = F.max(F.when(F.col("drug_class") == all_label, F.col("cost"))).over(Window.partitionBy())
    # six rows at most: the global window above is tiny
    out = full.withColumn("__total", total).where(F.col("drug_class") != all_label)
    return out.select(
        "drug_class",
        F.coalesce("drugs", F.lit(0)).cast("bigint").alias("drugs"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("cost", F.lit(0.0)).cast("double").alias("cost"),
        F.when(
            F.coalesce("__total", F.lit(0.0)) != 0, F.coalesce("cost", F.lit(0.0)) / F.col("__total")
        ).alias("cost_share"),
    )


def opioid_prescribing_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: claims, opioid and long-acting opioid claims, opioid share."""
    st = states(current_rows(spark, data_dir, ["tot_clms", "is_opioid_drug", "is_long_acting_opioid"]))
    out = st.groupBy("geo_desc").agg(
        F.count(F.lit(1)).cast("bigint").alias("drugs"),
        _sum0("tot_clms").cast("bigint").alias("total_claims"),
        _sum0(F.when(F.col("is_opioid_drug"), F.col("tot_clms"))).cast("bigint").alias("opioid_claims"),
        _sum0(F.when(F.col("is_long_acting_opioid"), F.col("tot_clms")))
        .cast("bigint")
        .alias("long_acting_opioid_claims"),
    )
    return out.withColumn(
        "opioid_share",
        F.when(F.col("total_claims") != 0, F.col("opioid_claims") / F.col("total_claims")),
    )


def state_top_drugs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every state, the ``k`` drugs with the highest total drug cost."""
    st = states(current_rows(spark, data_dir, ["brnd_name", "gnrc_name", "tot_drug_cst", "tot_clms"]))
    st = st.where(F.col("tot_drug_cst").isNotNull())
    top = top_k_within_groups(
        st, ["geo_desc"], [F.col("tot_drug_cst").desc(), F.col("drug_id").asc()], k
    )
    return top.select("geo_desc", "rank", "drug_id", "brnd_name", "gnrc_name", "tot_drug_cst", "tot_clms")


def senior_share_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of national claims and cost that falls to beneficiaries 65 and over."""
    cols = ["brnd_name", "gnrc_name", "tot_clms", "ge65_tot_clms", "tot_drug_cst", "ge65_tot_drug_cst", "is_ge65_suppressed"]
    nat = latest_national(current_rows(spark, data_dir, cols))
    open_ = ~F.coalesce(F.col("is_ge65_suppressed"), F.lit(False))
    return nat.select(
        "drug_id",
        "brnd_name",
        "gnrc_name",
        F.when(
            open_ & (F.col("tot_clms") > 0) & F.col("ge65_tot_clms").isNotNull(),
            F.col("ge65_tot_clms") / F.col("tot_clms"),
        ).alias("ge65_claim_share"),
        F.when(
            open_ & (F.col("tot_drug_cst") > 0) & F.col("ge65_tot_drug_cst").isNotNull(),
            F.col("ge65_tot_drug_cst") / F.col("tot_drug_cst"),
        ).alias("ge65_cost_share"),
        F.col("is_ge65_suppressed").alias("suppressed"),
    )


def generic_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per generic name: brands, drugs, rows and national cost."""
    cur = current_rows(spark, data_dir, ["brnd_name", "gnrc_name", "tot_drug_cst"]).where(F.col("gnrc_name").isNotNull())
    return cur.groupBy("gnrc_name").agg(
        F.count_distinct("brnd_name").cast("bigint").alias("brands"),
        F.count_distinct("drug_id").cast("bigint").alias("drugs"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(F.col("geo_level") == NATIONAL, F.col("tot_drug_cst"))).alias("national_cost"),
    )


def drug_cost_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0, min_rows: int = 5
) -> DataFrame:
    """State rows costing at least ``factor`` times their generic's median per claim.

    The median is exact and computed per generic without collecting a
    generic's rows into one task (one generic may hold a tenth of the feed).
    """
    st = states(current_rows(spark, data_dir, ["gnrc_name", "tot_clms", "tot_drug_cst"])).where(
        (F.col("tot_clms") > 0) & F.col("tot_drug_cst").isNotNull() & F.col("gnrc_name").isNotNull()
    )
    rows = st.select(
        "geo_desc", "drug_id", "gnrc_name", (F.col("tot_drug_cst") / F.col("tot_clms")).alias("cost_per_claim")
    )
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    medians = group_median(
        rows, ["gnrc_name"], "cost_per_claim", out_col="generic_median", count_col="__n", materialize=False
    )
    qualified = medians.where((F.col("__n") >= min_rows) & (F.col("generic_median") != 0))
    joined = rows.join(qualified.select("gnrc_name", "generic_median"), "gnrc_name")
    return joined.where(F.col("cost_per_claim") >= factor * F.col("generic_median")).select(
        "geo_desc",
        "drug_id",
        "gnrc_name",
        "cost_per_claim",
        "generic_median",
        (F.col("cost_per_claim") / F.col("generic_median")).alias("ratio"),
    )


def business_key_columns() -> list[F.Column]:
    """The four drug-geography key columns, trimmed of ASCII spaces."""
    return [cf.trim_spaces(c).alias(c) for c in DRUG_BUSINESS_KEY]


def duplicate_drug_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug-geography records delivered more than once, and whether they disagree."""
    raw = read_table(spark, data_dir, "medicare_data")
    keyed = raw.select(
        *business_key_columns(),
        F.struct(*[F.col(c) for c in DRUG_VALUE_COLUMNS]).alias("__values"),
        F.col(EXTRACTED_AT),
    )
    out = keyed.groupBy(*DRUG_BUSINESS_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_distinct("__values").cast("bigint").alias("versions"),
        F.min(EXTRACTED_AT).alias("first_extracted_at"),
        F.max(EXTRACTED_AT).alias("last_extracted_at"),
    )
    return out.where(F.col("deliveries") > 1)


def fold_name(c) -> F.Column:
    """Name with outer Unicode white space removed, lower-cased."""
    stripped = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.lower(stripped)


def drug_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and generic spellings that differ only in case or outer white space."""
    raw = read_table(spark, data_dir, "medicare_data")
    names = raw.select(
        F.inline(
            F.array(
                F.struct(F.lit("brnd_name").alias("column_name"), F.col("brnd_name").alias("name")),
                F.struct(F.lit("gnrc_name").alias("column_name"), F.col("gnrc_name").alias("name")),
            )
        )
    ).where(F.col("name").isNotNull())
    # distinct spellings first: the per-name groups below hold spellings, not rows
    spellings = names.groupBy("column_name", "name").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy("column_name", fold_name("name").alias("folded_name")).agg(
        F.array_sort(F.collect_list("name")).alias("variants"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return grouped.where(F.size("variants") > 1)


def drug_class_claims_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per state with one column per drug class."""
    st = states(current_rows(spark, data_dir, ["tot_clms", *[f for _, f in DRUG_CLASSES]]))
    aggs = [
        _sum0(F.when(F.col(flag), F.col("tot_clms"))).cast("bigint").alias(f"{name}_claims")
        for name, flag in DRUG_CLASSES
    ]
    return st.groupBy("geo_desc").agg(*aggs, _sum0("tot_clms").cast("bigint").alias("total_claims"))


def drug_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """National cost and claims from brand to generic to grand total."""
    nat = national(current_rows(spark, data_dir, ["brnd_name", "gnrc_name", "tot_drug_cst", "tot_clms"]))
    r = nat.rollup("gnrc_name", "brnd_name").agg(
        F.grouping_id().alias("__g"),
        F.sum("tot_drug_cst").alias("cost"),
        F.sum("tot_clms").cast("bigint").alias("claims"),
        F.count(F.lit(1)).cast("bigint").alias("drugs"),
    )
    level = F.when(F.col("__g") == 0, "brand").when(F.col("__g") == 1, "generic").otherwise("all")
    return r.select(level.alias("level"), "gnrc_name", "brnd_name", "cost", "claims", "drugs")


def approx_distinct_drugs_by_state(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per state: exact rows and HyperLogLog++ estimates of distinct drugs and generics."""
    st = states(current_rows(spark, data_dir, ["gnrc_name"]))
    return st.groupBy("geo_desc").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("drug_id", rsd).cast("bigint").alias("drugs"),
        F.approx_count_distinct("gnrc_name", rsd).cast("bigint").alias("generics"),
    )


def heavy_hitter_generics(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Generic names holding at least ``share`` of all delivered records, with their counts.

    The counts are exact: they are summed up in each task before the shuffle,
    so a very common name costs no more than a rare one.
    """
    raw = read_table(spark, data_dir, "medicare_data")
    generic, total = cf.trim_spaces("gnrc_name"), raw.count()
    counts = raw.where(generic != "").groupBy(generic.alias("generic")).agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.where(F.col("estimated_rows") >= share * total).withColumn("total_rows", F.lit(total).cast("bigint"))


def stratified_review_sample(
    spark: SparkSession, data_dir: str, per_state: int = 25, seed: int = 42
) -> DataFrame:
    """Up to ``per_state`` current state rows per state, drawn reproducibly.

    Each row gets a seeded hash of its key as its random draw; the rows with
    the smallest draws form the sample, which makes every subset of the
    stratum's size equally likely and the same seed give the same rows.
    """
    st = states(current_rows(spark, data_dir, ["brnd_name", "gnrc_name", "tot_clms", "tot_drug_cst"]))
    draw = F.xxhash64(F.lit(seed), F.col("geo_level"), F.col("geo_desc"), F.col("drug_id"))
    top = top_k_within_groups(
        st.withColumn("__draw", draw), ["geo_desc"], [F.col("__draw"), F.col("drug_id")], per_state, "__pos"
    )
    return top.select("geo_desc", "drug_id", "brnd_name", "gnrc_name", "tot_clms", "tot_drug_cst", RAW_ID)


def drug_cost_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each state drug row by how far its cost departs from the norm.

    A linear model of log cost on log claims, beneficiaries and fills is fit
    over all state rows with positive values (Spark ML, distributed).  Each
    row's residual is scaled by the residual standard deviation; ``z_score``
    beyond +-3 marks an anomaly.
    """
    st = states(current_rows(spark, data_dir, ["tot_drug_cst", "tot_clms", "tot_benes", "tot_30day_fills"]))
    feats = st.where(
        (F.col("tot_drug_cst") > 0) & (F.col("tot_clms") > 0) & (F.col("tot_30day_fills") > 0)
    ).select(
        "geo_desc",
        "drug_id",
        "tot_drug_cst",
        F.log("tot_clms").alias("log_claims"),
        F.log(F.when(F.col("tot_benes") > 0, F.col("tot_benes")).otherwise(F.col("tot_clms"))).alias("log_benes"),
        (~F.coalesce(F.col("tot_benes") > 0, F.lit(False))).cast("double").alias("benes_suppressed"),
        F.log("tot_30day_fills").alias("log_fills"),
        F.log("tot_drug_cst").alias("log_cost"),
    )
    assembler = VectorAssembler(
        inputCols=["log_claims", "log_benes", "benes_suppressed", "log_fills"], outputCol="features"
    )
    lr = LinearRegression(featuresCol="features", labelCol="log_cost", regParam=0.0)
    model = Pipeline(stages=[assembler, lr]).fit(feats)
    # residual spread from the distributed training summary: one scalar
    sd = model.stages[-1].summary.rootMeanSquaredError
    scored = model.transform(feats).withColumn("residual", F.col("log_cost") - F.col("prediction"))
    out = scored.withColumn("sd", F.lit(sd))
    return out.select(
        "geo_desc",
        "drug_id",
        "tot_drug_cst",
        F.exp("prediction").alias("expected_cost"),
        "residual",
        F.when(F.col("sd") > 0, F.col("residual") / F.col("sd")).alias("z_score"),
    ).withColumn("is_anomaly", F.abs(F.col("z_score")) >= 3)



def drug_spend_by_state_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and drug class: drugs, claims, cost, cost per claim and the
    state's rank among states by cost per claim within the class.

    Classes as in :func:`drug_class_spend` (a drug counts in each of its
    classes; ``unclassified`` holds drugs in none).  Rank 1 is the most
    expensive state per claim; states without claims get no rank.
    """
    st = states(current_rows(spark, data_dir, ["tot_clms", "tot_drug_cst", *[f for _, f in DRUG_CLASSES]]))
    per = st.select(
        "geo_desc", F.explode(class_labels()).alias("drug_class"), "tot_clms", "tot_drug_cst"
    ).groupBy("geo_desc", "drug_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("drugs"),
        _sum0("tot_clms").cast("bigint").alias("claims"),
        F.coalesce(F.sum("tot_drug_cst"), F.lit(0.0)).cast("double").alias("cost"),
    )
    per = per.withColumn("cost_per_claim", F.when(F.col("claims") > 0, F.col("cost") / F.col("claims")))
    ranked = rank_within_groups(per, ["drug_class"], "cost_per_claim", "state_rank", descending=True)
    return ranked.select("geo_desc", "drug_class", "drugs", "claims", "cost", "cost_per_claim", "state_rank")


def cheapest_brand_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and generic with two drugs or more: what they cost, and would cost at the cheapest one's rate.

    A drug's rate is its cost for a 30-day fill; of equal rates the least
    drug_id counts.  Rows without a usable cost or number of fills are left out.
    """
    cost, fills = F.col("tot_drug_cst"), F.col("tot_30day_fills")
    current = states(current_rows(spark, data_dir, ["gnrc_name", "tot_drug_cst", "tot_30day_fills"]))
    # NaN counts as greater than infinity
    usable = current.where(F.col("gnrc_name").isNotNull() & (cost >= 0) & (cost < float("inf")) & (fills > 0) & (fills < float("inf")))
    groups = usable.groupBy("geo_desc", "gnrc_name").agg(
        F.count("*").alias("drugs"), F.sum(cost).alias("cost"), F.min(F.struct((cost / fills).alias("rate"), "drug_id")).alias("cheapest"), F.sum(fills).alias("fills")
    )
    rate = F.col("cheapest.rate")
    return groups.where("drugs >= 2").select("geo_desc", "gnrc_name", "drugs", "cost", F.col("cheapest.drug_id").alias("cheapest_drug_id"), rate.alias("cheapest_rate"), (rate * F.col("fills")).alias("cost_at_cheapest"))


def drug_cost_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, what each geography's drugs were known to cost, and why that changed.

    A change comes from drugs delivered for the first time, or from revisions
    of known ones.  Months and geographies without a delivery have no row.
    Costs that are missing or not finite count as 0.
    """
    geography, cost = ["geo_level", "geo_desc"], F.col("tot_drug_cst")
    known = staged_with_geography(read_table(spark, data_dir, "medicare_data")).where("drug_id IS NOT NULL")
    usable = F.coalesce(F.when(F.abs(cost) < float("inf"), cost), F.lit(0.0)).alias("cost")
    month = F.date_format(EXTRACTED_AT, "yyyy-MM").alias("month")
    latest = known.groupBy(*geography, "drug_id", month).agg(F.max(F.struct(EXTRACTED_AT, RAW_ID, usable))["cost"].alias("cost"))
    # at most one row for each month
    before = F.lag("cost").over(Window.partitionBy(*geography, "drug_id").orderBy("month"))
    changes = latest.withColumn("before", before).groupBy("month", *geography).agg(
        F.count_if(F.col("before").isNull()).alias("new_drugs"),
        F.coalesce(F.sum(F.when(F.col("before").isNull(), F.col("cost"))), F.lit(0.0)).alias("new_cost"),
        F.count_if(F.col("cost") != F.col("before")).alias("revised_drugs"),
        F.coalesce(F.sum(F.col("cost") - F.col("before")), F.lit(0.0)).alias("revised_cost"),
    )
    closing = F.sum(F.col("new_cost") + F.col("revised_cost")).over(Window.partitionBy(*geography).orderBy("month"))
    cents = lambda c: (F.round(c, 2) + F.lit(0.0))  # no negative zero
    totals = changes.withColumn("closing", closing).withColumn("opening", F.col("closing") - F.col("new_cost") - F.col("revised_cost"))
    return totals.select(
        "month", *geography, cents("opening").alias("opening_cost"), "new_drugs", cents("new_cost").alias("new_cost"), "revised_drugs", cents("revised_cost").alias("revised_cost"), cents("closing").alias("closing_cost")
    )
