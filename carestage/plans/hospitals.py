"""Analytics over the hospital sheet.

:func:`directory_of` reduces the staged sheet to one current record per
hospital.  Sheets exported through number cells lose leading zeros, so ids
are normalised (``10001`` -> ``010001``) before records are matched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage import functions as cf
from carestage.operators.graph import connected_components
from carestage.operators.latest import latest_per_key
from carestage.operators.ranking import rank_within_groups, top_k_within_groups
from carestage.plans.staging import staged_hospitals
from carestage.schemas import AUDIT_COLUMNS, EXTRACTED_AT, HOSPITAL_COUNT_COLUMNS, RAW_ID
from carestage.session import run_folder

DIRECTORY_COLUMNS = (
    "norm_provider_id",
    "hospital_name",
    "city",
    "state",
    "zip_code",
    "hospital_type",
    "hospital_ownership",
    "has_emergency_services",
    "hospital_overall_rating",
    "safety_measures_better_count",
    "safety_measures_worse_count",
    "mortality_measures_better_count",
    "mortality_measures_worse_count",
    "readmission_measures_better_count",
    "readmission_measures_worse_count",
    "records",
    RAW_ID,
)
MEASURE_COUNTS = tuple(out for _, out in HOSPITAL_COUNT_COLUMNS)
SCORE_PAIRS = (
    ("safety_measures_better_count", "safety_measures_worse_count"),
    ("mortality_measures_better_count", "mortality_measures_worse_count"),
    ("readmission_measures_better_count", "readmission_measures_worse_count"),
)


def with_norm_id(staged: DataFrame) -> DataFrame:
    """Staged rows with ``norm_provider_id``; rows without an id dropped."""
    pid = F.col("provider_id")
    return staged.where(pid.isNotNull() & (pid != "")).withColumn(
        "norm_provider_id", cf.pad_provider_id(pid)
    )


def full_directory_of(staged: DataFrame) -> DataFrame:
    """Every staged column of the current record per normalised id, plus ``records``."""
    keyed = with_norm_id(staged)
    return latest_per_key(keyed, ["norm_provider_id"], [EXTRACTED_AT, RAW_ID], count_as="records")


def directory_of(staged: DataFrame) -> DataFrame:
    """The directory columns of the current record per normalised id."""
    carried = [c for c in DIRECTORY_COLUMNS if c != "records"] + [EXTRACTED_AT]
    keyed = with_norm_id(staged).select(*carried)
    latest = latest_per_key(keyed, ["norm_provider_id"], [EXTRACTED_AT, RAW_ID], count_as="records")
    return latest.select(*DIRECTORY_COLUMNS)


def rated(c: str = "hospital_overall_rating") -> Column:
    return F.col(c).between(1, 5)


def net_score() -> Column:
    """Better minus worse measure counts; a NULL count is 0, all NULL gives NULL."""
    parts = [F.coalesce(F.col(b), F.lit(0)) - F.coalesce(F.col(w), F.lit(0)) for b, w in SCORE_PAIRS]
    any_present = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for pair in SCORE_PAIRS for c in pair])
    return F.when(any_present, reduce(lambda a, b: a + b, parts)).cast("bigint")


# ---------------------------------------------------------------- jobs


def hospital_directory_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per hospital, ids normalised."""
    return directory_of(staged_hospitals(spark, data_dir))


def hospitals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: hospitals, rated hospitals, their mean rating, emergency services."""
    d = hospital_directory_current(spark, data_dir)
    return d.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("hospitals"),
        F.count_if(rated()).cast("bigint").alias("rated"),
        F.avg(F.when(rated(), F.col("hospital_overall_rating"))).alias("avg_rating"),
        F.count_if(F.col("has_emergency_services")).cast("bigint").alias("emergency"),
    )


def hospital_type_ownership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean rating for every type x ownership combination and subtotal."""
    d = hospital_directory_current(spark, data_dir)
    c = d.cube("hospital_type", "hospital_ownership").agg(
        (F.grouping("hospital_type") == 1).alias("type_total"),
        (F.grouping("hospital_ownership") == 1).alias("ownership_total"),
        F.count(F.lit(1)).cast("bigint").alias("hospitals"),
        F.avg(F.when(rated(), F.col("hospital_overall_rating"))).alias("avg_rating"),
    )
    return c.select("hospital_type", "hospital_ownership", "type_total", "ownership_total", "hospitals", "avg_rating")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    d = hospital_directory_current(spark, data_dir)
    return d.withColumn("net_score", net_score())


def hospital_measure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net measure score per hospital and its rank within the state."""
    s = _scores(spark, data_dir).select("norm_provider_id", "state", "net_score")
    return rank_within_groups(s, ["state"], "net_score", "state_rank", descending=True)


def top_hospitals_per_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best rated hospitals of each state, ties broken by net score."""
    s = _scores(spark, data_dir).where(rated())
    top = top_k_within_groups(
        s,
        ["state"],
        [
            F.col("hospital_overall_rating").desc(),
            F.col("net_score").desc_nulls_last(),
            F.col("norm_provider_id").asc(),
        ],
        k,
    )
    return top.select("state", "rank", "norm_provider_id", "hospital_name", "hospital_overall_rating", "net_score")


def conflicting_provider_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers listed more than once and the columns on which their rows disagree.

    Values of a column are all equal (NULL equal to NULL) exactly when
    min = max and the column is either always or never NULL, so one hash
    aggregation answers it for every column at once.
    """
    keyed = with_norm_id(staged_hospitals(spark, data_dir))
    cols = [c for c in keyed.columns if c not in AUDIT_COLUMNS and c != "norm_provider_id"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.min(c).alias(f"__min{i}"),
            F.max(c).alias(f"__max{i}"),
            F.count(c).alias(f"__nn{i}"),
        ]
    g = keyed.groupBy("norm_provider_id").agg(*aggs).where(F.col("rows") > 1)
    differs = [
        F.when(
            (F.col(f"__min{i}") != F.col(f"__max{i}"))
            | ((F.col(f"__nn{i}") > 0) & (F.col(f"__nn{i}") < F.col("rows"))),
            F.lit(c),
        )
        for i, c in enumerate(cols)
    ]
    return g.select(
        "norm_provider_id",
        F.col("rows").cast("bigint"),
        F.array_sort(F.filter(F.array(*differs), lambda x: x.isNotNull())).alias("differing_columns"),
    )


def hospital_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital counts from city to state to the whole country."""
    d = hospital_directory_current(spark, data_dir)
    r = d.rollup("state", "city").agg(
        F.grouping_id().alias("__g"),
        F.count(F.lit(1)).cast("bigint").alias("hospitals"),
        F.count_if(F.col("has_emergency_services")).cast("bigint").alias("emergency"),
    )
    level = F.when(F.col("__g") == 0, "city").when(F.col("__g") == 1, "state").otherwise("all")
    return r.select(level.alias("level"), "state", "city", "hospitals", "emergency")


def _strip_upper(c: str) -> Column:
    return F.upper(F.regexp_replace(F.col(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))


def hospital_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sheet rows describing the same hospital.

    Rows link through a shared normalised id or through equal name and
    5-character ZIP prefix (white space stripped, upper case).  Clusters are
    connected components, found by label propagation over (row, key) edges:
    no pairs of rows are ever materialised.
    """
    staged = staged_hospitals(spark, data_dir)
    pid = F.col("provider_id")
    name = _strip_upper("hospital_name")
    zip5 = F.substring(_strip_upper("zip_code"), 1, 5)
    id_key = F.when(pid.isNotNull() & (pid != ""), F.concat(F.lit("id:"), cf.pad_provider_id(pid)))
    name_key = F.when(
        name.isNotNull() & (name != "") & zip5.isNotNull() & (zip5 != ""),
        F.concat(F.lit("nz:"), name, F.lit("\u0000"), zip5),
    )
    edges = staged.select(F.col(RAW_ID).alias("node"), F.explode(F.array(id_key, name_key)).alias("key"))
    nodes = staged.select(F.col(RAW_ID).alias("node"))
    labels = connected_components(nodes, edges.where(F.col("key").isNotNull()))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias(RAW_ID), F.col("component").alias("cluster_id"), "cluster_size"
    )


def _rating_features(d: DataFrame) -> DataFrame:
    counts = [F.coalesce(F.col(c), F.lit(-1)).cast("double").alias(c) for c in MEASURE_COUNTS]
    return d.select(
        "norm_provider_id",
        "hospital_overall_rating",
        *counts,
        cf.category("hospital_type").alias("hospital_type"),
        cf.category("hospital_ownership").alias("hospital_ownership"),
        cf.category("state").alias("state"),
        F.col("has_emergency_services").cast("double").alias("emergency"),
    )


def _rating_pipeline(seed: int) -> Pipeline:
    cats = ["hospital_type", "hospital_ownership", "state"]
    idx = StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep")
    vec = VectorAssembler(
        inputCols=list(MEASURE_COUNTS) + ["emergency"] + [f"{c}_oh" for c in cats], outputCol="features"
    )
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=50, maxDepth=6, seed=seed)
    return Pipeline(stages=[idx, enc, vec, rf])


def predict_missing_ratings(
    spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Predict the star rating of hospitals whose rating is not available.

    A random forest is fit on rated hospitals (measure counts, type,
    ownership, state, emergency services).  A seeded 80/20 split measures
    holdout accuracy against always predicting the most frequent rating;
    if the forest does not beat that baseline the baseline is used.  The
    fitted model and the metrics are saved under ``out_dir``.
    """
    out_dir = out_dir or run_folder(spark, "predict_missing_ratings")
    d = _rating_features(full_directory_of(staged_hospitals(spark, data_dir)))
    train_all = d.where(rated()).withColumn("label", F.col("hospital_overall_rating").cast("double"))
    todo = d.where(~F.coalesce(rated(), F.lit(False)))
    train, hold = train_all.randomSplit([0.8, 0.2], seed=seed)
    majority_row = train.groupBy("label").count().orderBy(F.desc("count"), F.asc("label")).first()
    majority = majority_row["label"] if majority_row else 3.0
    model = _rating_pipeline(seed).fit(train) if train.limit(1).count() else None
    hold_n = hold.count()
    if hold_n and model is not None:
        scored = model.transform(hold)
        acc = scored.where(F.col("prediction") == F.col("label")).count() / hold_n
    else:
        acc = 0.0
    base = hold.where(F.col("label") == majority).count() / hold_n if hold_n else 0.0
    use_model = model is not None and acc >= base
    final = _rating_pipeline(seed).fit(train_all) if use_model else None
    spark.createDataFrame(
        [(float(acc), float(base), bool(use_model), int(hold_n))],
        "holdout_accuracy double, majority_baseline double, model_used boolean, holdout_rows int",
    ).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    if final is not None:
        final.write().overwrite().save(f"{out_dir}/model")
        pred = final.transform(todo).select("norm_provider_id", F.col("prediction"))
    else:
        pred = todo.select("norm_provider_id", F.lit(majority).alias("prediction"))
    return pred.select(
        "norm_provider_id",
        F.greatest(F.lit(1), F.least(F.lit(5), F.round("prediction"))).cast("bigint").alias("predicted_rating"),
    )


def load_rating_model(path: str) -> PipelineModel:
    """Load a rating model saved by :func:`predict_missing_ratings`."""
    return PipelineModel.load(path)


def hospital_peer_groups(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 42) -> DataFrame:
    """Group hospitals into ``k`` peer groups by their measure-count profile.

    K-means over standardised counts (missing counts as 0 plus a missing
    indicator per count), so hospitals of similar reporting size and mix
    share a group.  ``distance`` is the distance to the group centre.
    """
    d = full_directory_of(staged_hospitals(spark, data_dir))
    feats = d.select(
        "norm_provider_id",
        "state",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in MEASURE_COUNTS],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in MEASURE_COUNTS],
    )
    cols = list(MEASURE_COUNTS) + [f"{c}_missing" for c in MEASURE_COUNTS]
    vec = VectorAssembler(inputCols=cols, outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="peer_group")
    model = Pipeline(stages=[vec, scale, km]).fit(feats)
    centers = model.stages[-1].clusterCenters()
    centre = F.element_at(
        F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers]), F.col("peer_group") + 1
    )
    diffs = F.zip_with(vector_to_array("features"), centre, lambda a, b: (a - b) * (a - b))
    out = model.transform(feats)
    return out.select(
        "norm_provider_id",
        "state",
        F.col("peer_group").cast("bigint"),
        F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)).alias("distance"),
    )
