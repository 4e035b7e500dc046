"""Monthly loads of all sources into one lasting raw layer, and changes to what was landed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.operators.latest import latest_per_key
from carestage.operators.quality import quality_report
from carestage.operators.ranking import join_on_keys
from carestage.plans import staging
from carestage.plans.drugs import CURRENT_KEY, staged_with_geography
from carestage.plans.feed import new_feed_rows
from carestage.plans.ingestion import ICD_HEADER_NAMES
from carestage.plans.inpatient import flatten_lines, quarantine_lines
from carestage.plans.quality import STAGING_CHECKS
from carestage.schemas import AUDIT_COLUMNS, EXTRACTED_AT, HOSPITAL_COLUMNS, ICD_COLUMNS, OUTPATIENT_YEARS, RAW_ID
from carestage.session import keep, run_folder
from carestage.sources.api import failed_pages, fetch_pages, parse_feed_pages
from carestage.sources.catalog import stamp_audit
from carestage.sources.json_records import read_lines
from carestage.sources.layer import RawLayer
from carestage.sources.sheets import read_sheet
from carestage.sources.tables import read_table

OUTPATIENT_TABLES = tuple(f"outpatient_charges_{y}" for y in OUTPATIENT_YEARS)
LANDED_TABLES = ("medicare_data", "icd_11", "hospital_general_info", *OUTPATIENT_TABLES, "inpatient")
WITHDRAWN_FEED = "medicare_data_withdrawn"


@dataclass(frozen=True)
class Sources:
    """Where the sources are read: folders of exports, the feed's endpoint, and a reader for database tables."""

    hospital_sheet: str
    disease_code_sheet: str
    inpatient_exports: str
    feed_endpoint: str
    database: Callable[[str], DataFrame]


def _by_month() -> F.Column:
    """A monthly delivery is a piece of its own, so that it can be taken out again cheaply."""
    return F.date_format(EXTRACTED_AT, "yyyy-MM")


def load_sources(spark: SparkSession, raw_dir: str, sources: Sources, extracted_at: datetime | str, feed_history: DataFrame | None = None) -> int:
    """Load every source into the raw layer at ``raw_dir``; returns the layer's new version.

    Of the drug feed, records are appended whose key has not been landed; with
    ``feed_history`` that becomes the landed feed, and nothing is fetched.
    All other tables are replaced.  They change together: after a failure the
    layer is as before.  Beside the seven tables the layer gets the unreadable
    export lines (``inpatient_quarantine``) and the feed pages that could not
    be read (``feed_failures``).  The staging views then show the new version,
    and the report of their data tests lies in ``raw_dir``/reports.
    """
    layer = RawLayer(spark, raw_dir)
    lines = read_lines(spark, sources.inpatient_exports)
    replace = {
        "hospital_general_info": stamp_audit(read_sheet(spark, sources.hospital_sheet, HOSPITAL_COLUMNS), extracted_at),
        "icd_11": stamp_audit(read_sheet(spark, sources.disease_code_sheet, ICD_COLUMNS, ICD_HEADER_NAMES), extracted_at),
        "inpatient": stamp_audit(flatten_lines(lines), extracted_at, ["file_name", "line_number", "discharge_index"]),
        "inpatient_quarantine": stamp_audit(quarantine_lines(lines), extracted_at, ["file_name", "line_number"]),
        **{t: stamp_audit(sources.database(t), extracted_at) for t in OUTPATIENT_TABLES},
    }
    append = {}
    if feed_history is not None:
        replace["medicare_data"] = feed_history
    else:
        responses = keep(fetch_pages(spark, sources.feed_endpoint), "feed-responses")
        replace["feed_failures"] = failed_pages(responses)
        append["medicare_data"] = new_feed_rows(parse_feed_pages(responses), layer.read("medicare_data"))
    version = layer.load(replace, append, split={"medicare_data": _by_month()})
    publish_staging(layer)
    views = {view: spark.table(view) for view in staging.MODEL_SOURCES}
    quality_report(views, STAGING_CHECKS).write.mode("overwrite").parquet(f"{layer.folder}/reports/version={version}")
    return version


def publish_staging(layer: RawLayer) -> None:
    """Point ``raw.*`` and the staging views of the layer's tables at its current version."""
    layer.publish()
    for view, table in staging.MODEL_SOURCES.items():
        if table in layer.pieces():
            staging.publish_model(layer.spark, view)


def compare_loads(layer: RawLayer, first: int, second: int) -> DataFrame:
    """Rows of each landed table in two versions, and its distinct rows in the second, audit columns ignored."""

    def sizes(table: str) -> DataFrame:
        after = layer.read(table, second)
        distinct = after.drop(*AUDIT_COLUMNS).distinct().agg(F.count("*").alias("distinct_rows"))
        counts = [df.agg(F.count("*").alias(f"rows_month_{i}")) for i, df in enumerate((layer.read(table, first), after), 1)]
        # one row each
        return reduce(DataFrame.crossJoin, [*counts, distinct]).select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(sizes, LANDED_TABLES))


def withdraw_feed_delivery(spark: SparkSession, data_dir: str, month: str = "2024-03", raw_dir: str | None = None) -> DataFrame:
    """Take the drug records delivered in ``month`` back out of the landed feed.

    The feed lies in the raw layer at ``raw_dir``; if it is not there yet, it
    is landed from ``data_dir``.  Withdrawn rows move to a table of their own,
    from which :meth:`RawLayer.put_back` returns them.  A second run withdraws
    nothing and gives the same report.

    Returns the current records that the delivery had brought (see
    ``current_drug_rows``), and the older ones that take their place:
    ``effect`` is reverted, or removed where no older one is left.
    """
    layer = RawLayer(spark, raw_dir or run_folder(spark, "withdraw_feed_delivery"))
    if "medicare_data" not in layer.pieces():
        layer.load({"medicare_data": read_table(spark, data_dir, "medicare_data")}, split={"medicare_data": _by_month()})
    start = F.to_timestamp(F.lit(f"{month}-01"))
    delivered = (F.col(EXTRACTED_AT) >= start) & (F.col(EXTRACTED_AT) < F.add_months(start, 1).cast("timestamp"))
    layer.take_out("medicare_data", delivered, WITHDRAWN_FEED)
    publish_staging(layer)
    remaining = layer.read("medicare_data")
    taken = layer.read(WITHDRAWN_FEED) if WITHDRAWN_FEED in layer.pieces() else remaining.limit(0)
    return withdrawal_effects(remaining, taken.where(delivered))


def withdrawal_effects(remaining: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Keys whose latest record was in ``withdrawn``, with that record and the latest of ``remaining``."""
    key = list(CURRENT_KEY)

    def latest(raw: DataFrame, name: str) -> DataFrame:
        rows = staged_with_geography(raw).where("drug_id IS NOT NULL").select(*key, EXTRACTED_AT, RAW_ID, "tot_clms", "tot_drug_cst")
        found = latest_per_key(rows, key, [EXTRACTED_AT, RAW_ID])
        return found.select(*key, F.struct(EXTRACTED_AT, RAW_ID, "tot_clms", "tot_drug_cst").alias(name))

    both = join_on_keys(latest(withdrawn, "old"), latest(remaining, "new"), key, "left")
    order = [F.struct(F.col(f"{c}.{EXTRACTED_AT}"), F.col(f"{c}.{RAW_ID}")) for c in ("old", "new")]
    columns = [F.col(f"{c}.{source}").alias(f"{name}_{short}") for c, name in (("old", "withdrawn"), ("new", "restored")) for source, short in ((RAW_ID, "id"), ("tot_clms", "clms"), ("tot_drug_cst", "cst"))]
    effect = F.when(F.col("new").isNull(), "removed").otherwise("reverted").alias("effect")
    return both.where(F.col("new").isNull() | (order[0] > order[1])).select(*key, effect, *columns)


def adopt_classification_release(spark: SparkSession, data_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Replace the landed disease classification with its next release and report what changed.

    The classification lies in the raw layer at ``raw_dir``; if it is not
    there yet, it is landed from ``data_dir`` first.  The release before stays
    readable as an earlier version of the layer.  See :func:`release_changes`.
    """
    layer = RawLayer(spark, raw_dir or run_folder(spark, "adopt_classification_release"))
    if "icd_11" not in layer.pieces():
        layer.load({"icd_11": read_table(spark, data_dir, "icd_11")})
    before = layer.versions()[-1]
    layer.load({"icd_11": read_table(spark, data_dir, "icd_11_release")})
    publish_staging(layer)
    return release_changes(layer.read("icd_11", before), layer.read("icd_11"))


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Codes added, retired or retitled between two raw releases of the classification.

    ``successor`` of a retired code is the least added code that stands for
    the same entity (``foundation_ontology_uri``), if any.
    """

    def codes(raw: DataFrame, titles: str) -> DataFrame:
        staged = staging.disease_codes_model(raw).where("icd_code <> ''")
        uris = F.array_remove(F.collect_set("foundation_ontology_uri"), "")
        return staged.groupBy("icd_code").agg(F.array_sort(F.collect_set("disease_title")).alias(titles), uris.alias(f"{titles}_uris"))

    both = keep(codes(old, "old_titles").join(codes(new, "new_titles"), "icd_code", "full"), "codes")
    added = both.where("old_titles IS NULL").select(F.explode("new_titles_uris").alias("uri"), "icd_code")
    heirs = added.groupBy("uri").agg(F.min("icd_code").alias("heir"))
    retired = both.where("new_titles IS NULL").select("icd_code", F.explode("old_titles_uris").alias("uri"))
    successors = retired.join(heirs, "uri").groupBy("icd_code").agg(F.min("heir").alias("successor"))
    change = F.when(F.col("old_titles").isNull(), "added").when(F.col("new_titles").isNull(), "retired").otherwise("retitled")
    changed = both.where(~F.col("old_titles").eqNullSafe(F.col("new_titles")))
    nothing = F.array().cast("array<string>")
    return changed.join(successors, "icd_code", "left").select("icd_code", change.alias("change"), F.coalesce("old_titles", nothing).alias("old_titles"), F.coalesce("new_titles", nothing).alias("new_titles"), "successor")
