"""The ingest job and the entity tables it builds from engagement exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.operators import entities as ent
from leadflow.operators.relational import keep_first, keep_last, stack
from leadflow.schemas import COMPANIES, CONTACTS
from leadflow.session import new_work_dir, stored
from leadflow.sources.engagements import read_engagements as _read_e
from leadflow.sources.engagements import read_post_links
from leadflow.sources.exports import export_lines
from leadflow.sources.tables import read_table
from leadflow.sources.warehouse import LOAD_COLUMN, Warehouse, batch_load_id

ENTITY_DIFF = {
    "contacts": ent.new_contacts,
    "companies": ent.new_companies,
    "posts": ent.new_posts,
}

ENTITY_KEYS = {"contacts": "profileLink", "companies": "companyId", "posts": "postUrl"}

ENTITY_BUILD = {
    "contacts": ent.build_contacts,
    "companies": ent.build_companies,
    "posts": ent.build_posts,
}


def joined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ent.join_post_lookup(_read_e(spark, data_dir), read_post_links(spark, data_dir))


def read_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """E: the export with declared types and null-like text turned into nulls."""
    return _read_e(spark, data_dir)


def engagement_post_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with the post name and id from the lookup sheet."""
    return joined_lines(spark, data_dir).select(
        "export_id", "row_no", "sheet_row", "profileLink", "postUrl", "postId", "postName", "platform"
    )


def line_positions(e: DataFrame) -> DataFrame:
    """One row per line position (export_id, row_no): copies and one of its lines."""
    return e.groupBy("export_id", "row_no").agg(
        F.count("*").alias("copies"),
        F.any_value(F.struct(*[F.col(c) for c in e.columns])).alias("_line"),
    )


def quarantine_lines(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split line positions into (clean, quarantine).

    Quarantine holds one row per position and reason: 'null_profile_link',
    'null_post_url', 'repeated_line' (the position occurs more than once),
    with the number of copies. Clean holds one line per position with
    neither null reason.
    """
    reasons = F.array(
        F.when(F.col("_line.profileLink").isNull(), F.lit("null_profile_link")),
        F.when(F.col("_line.postUrl").isNull(), F.lit("null_post_url")),
        F.when(F.col("copies") > 1, F.lit("repeated_line")),
    )
    quarantine = (
        positions.select("export_id", "row_no", "copies", F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("export_id", "row_no", "reason", F.col("copies").cast("bigint"))
    )
    clean = positions.where(
        F.col("_line.profileLink").isNotNull() & F.col("_line.postUrl").isNotNull()
    ).select("_line.*")
    return clean, quarantine


def engagement_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside export lines that cannot be loaded or repeat, with a reason.

    The per-position table is computed once (one shuffle of the export) and
    staged in a fresh run folder; the clean lines (one per position) and the
    quarantined positions are both written from it, and the quarantine table
    is returned.
    """
    out = new_work_dir(spark, "engagement-quarantine")
    line_positions(_read_e(spark, data_dir)).write.parquet(f"{out}/positions")
    clean, quarantine = quarantine_lines(spark.read.parquet(f"{out}/positions"))
    clean.write.parquet(f"{out}/clean")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def build_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies: one row per company page, first complete line, slug id."""
    return ent.build_companies(joined_lines(spark, data_dir))


def build_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts: first line per profile link, minus lines that became companies."""
    return ent.build_contacts(joined_lines(spark, data_dir))


def build_contacts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts with every company page removed."""
    return ent.build_contacts(joined_lines(spark, data_dir), strict_people=True)


def build_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts: one row per post URL from the first line that mentions it."""
    return ent.build_posts(joined_lines(spark, data_dir))


def new_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts of this export that the warehouse does not hold (by profile link)."""
    return ent.new_contacts(build_contacts(spark, data_dir), read_table(spark, data_dir, "wh_contacts"))


def new_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies of this export whose slug id the warehouse does not hold."""
    return ent.new_companies(build_companies(spark, data_dir), read_table(spark, data_dir, "wh_companies"))


def new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of this export whose URL the warehouse does not hold."""
    return ent.new_posts(build_posts(spark, data_dir), read_table(spark, data_dir, "wh_posts"))


def ingest(
    spark: SparkSession,
    engagements: DataFrame,
    post_links: DataFrame,
    warehouse: Warehouse,
    load_id: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Build the three entities from one export and append the unseen rows.

    Each table is compared with every load but this one and then written as
    this load, so a rerun with the same ``load_id`` completes an interrupted
    load without duplicates. Returns (table_name, rows_loaded).
    """
    load_id = load_id or batch_load_id()
    joined = ent.join_post_lookup(engagements, post_links)
    # One row per company page: computed once, shared by both entities.
    winners = ent.company_winners(joined).persist()
    built = {
        "contacts": ent.build_contacts(joined, winners=winners),
        "companies": winners.select(*ent.COMPANY_COLUMNS),
        "posts": ent.build_posts(joined),
    }
    report = []
    for name in ("contacts", "companies", "posts"):
        held = warehouse.held(name, ENTITY_KEYS[name], exclude_load=load_id)
        delta = ENTITY_DIFF[name](built[name], held, null_safe=null_safe)
        report.append((name, warehouse.append(name, delta, load_id)))
    winners.unpersist()
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint")


def seed_warehouse(spark: SparkSession, data_dir: str, purpose: str, root: str | None = None) -> Warehouse:
    """The warehouse at ``root``, or a fresh one in the work folder.

    Tables that hold nothing yet start as the landed wh_* tables.
    """
    wh = Warehouse(spark, root or new_work_dir(spark, purpose))
    wh.seed("contacts", read_table(spark, data_dir, "wh_contacts"))
    wh.seed("companies", read_table(spark, data_dir, "wh_companies"))
    wh.seed("posts", read_table(spark, data_dir, "wh_posts"))
    return wh


def ingest_engagements(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The whole ingest job over the landed export, as one load.

    Appends to the warehouse at the location ``warehouse`` and returns the
    load report. Without a location it works on a fresh copy of the landed
    warehouse tables.
    """
    wh = seed_warehouse(spark, data_dir, "ingest-warehouse", warehouse)
    return ingest(spark, _read_e(spark, data_dir), read_post_links(spark, data_dir), wh)


def engagement_csv_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed lines of every landed CSV export."""
    return export_lines(read_table(spark, data_dir, "engagements_csv").drop("platform"))


def load_exports(
    spark: SparkSession,
    exports: DataFrame,
    post_links: DataFrame,
    warehouse: Warehouse,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Load CSV exports (export_id, exported_at, platform, content) as if month by month.

    ``lines`` are their lines if they are read already; then no content is needed.

    The entities of each month and platform are built by themselves, and a
    month loads the rows whose keys neither the warehouse nor an earlier month
    holds; rows without a key always load. That is the first month that builds
    a key, so all months are loaded in one pass. Each is a load of its own.
    Returns (month, platform, table_name, rows_loaded) for each platform with an
    export in the month.
    """
    month = F.to_date(F.trunc("exported_at", "month"))
    runs = exports.select(month.alias("month"), "platform").distinct()
    lines = export_lines(exports) if lines is None else lines
    lines = lines.withColumnRenamed("platform", "own_platform")
    joined = ent.join_post_lookup(lines, post_links).withColumn("platform", F.col("own_platform"))
    joined = stored(joined.withColumn("month", month).drop("own_platform"), "joined-lines")
    load, counts = batch_load_id(), []
    for name, build in ENTITY_BUILD.items():
        key = ENTITY_KEYS[name]
        built = build(joined, by=["month", "platform"])
        first = F.min("month").over(Window.partitionBy(key))
        built = built.withColumn("first", first).where(F.col(key).isNull() | (F.col("month") == F.col("first")))
        new = stored(ENTITY_DIFF[name](built.drop("first"), warehouse.held(name, key)), f"new-{name}")
        counts.append(new.groupBy("month", "platform").count().withColumn("table_name", F.lit(name)))
        new = new.withColumn(LOAD_COLUMN, F.concat(F.lit(f"{load}-"), F.date_format("month", "yyyy-MM")))
        warehouse.append_loads(name, new, [])
    tables = F.explode(F.array(*map(F.lit, ENTITY_BUILD))).alias("table_name")
    loaded = runs.select("month", "platform", tables).join(stack(counts), ["month", "platform", "table_name"], "left")
    return stored(loaded.select("month", "platform", "table_name", F.coalesce("count", F.lit(0)).alias("rows_loaded")), "loaded")


def company_slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company ids shared by several company pages (distinct URLs, sorted)."""
    complete = ent.complete_company_rows(_read_e(spark, data_dir))
    return (
        complete.groupBy("companyId")
        .agg(F.array_sort(F.collect_set("companyUrl")).alias("urls"))
        .where(F.size("urls") >= 2)
        .select("companyId", F.size("urls").cast("bigint").alias("pages"), "urls")
    )


def key_duplicates(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys occurring in two or more rows, with the count of exact copies."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count("*").alias("rows"), F.count_distinct(whole).alias("_distinct"))
        .where(F.col("rows") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            "key_value",
            "rows",
            (F.col("rows") - F.col("_distinct")).alias("exact_copies"),
        )
    )


def stored_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored more than once in the warehouse tables."""
    return (
        key_duplicates(read_table(spark, data_dir, "wh_contacts"), "contacts", "profileLink")
        .unionByName(key_duplicates(read_table(spark, data_dir, "wh_companies"), "companies", "companyId"))
        .unionByName(key_duplicates(read_table(spark, data_dir, "wh_posts"), "posts", "postUrl"))
    )


def compact_contacts(stored: DataFrame) -> DataFrame:
    """One stored row per non-null profileLink; the row kept is a whole stored row."""
    cols = [f.name for f in CONTACTS.fields]
    return keep_first(stored.where(F.col("profileLink").isNotNull()), ["profileLink"], cols, cols)


def compact_stored_contacts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the stored contacts with one row per profile link."""
    wh = seed_warehouse(spark, data_dir, "compact-warehouse", warehouse)
    wh.replace("contacts", compact_contacts(wh.read("contacts")))
    return wh.read("contacts")


def latest_company_lines(e: DataFrame) -> DataFrame:
    """The last complete line per companyUrl in source order, with its slug id."""
    complete = ent.complete_company_rows(e)
    return keep_last(
        complete, ["companyUrl"], ["export_id", "row_no"], [f.name for f in COMPANIES.fields]
    )


def refresh_followers(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert companies: refresh follower text of stored pages, insert unseen pages."""
    cols = [f.name for f in COMPANIES.fields]
    fresh = latest.select(F.col("companyUrl").alias("_u"), F.col("followersCount").alias("_f"))
    updated = stored.join(fresh, stored["companyUrl"] == fresh["_u"], "left").select(
        "companyId",
        "companyName",
        "companyUrl",
        F.coalesce(F.col("_f"), F.col("followersCount")).alias("followersCount"),
    )
    inserted = latest.join(stored.select("companyUrl").distinct(), "companyUrl", "left_anti").select(*cols)
    return updated.unionByName(inserted)


def refresh_company_followers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh stored company follower counts from the export and insert new pages."""
    wh = seed_warehouse(spark, data_dir, "followers-warehouse", warehouse)
    merged = refresh_followers(wh.read("companies"), latest_company_lines(_read_e(spark, data_dir)))
    wh.replace("companies", merged)
    return wh.read("companies")


def backfill_posts(stored: DataFrame, post_links: DataFrame) -> DataFrame:
    """Fill missing post ids and names of stored posts from the sheet.

    A link's entry is its row with the smallest sheet_row; values already
    present stay.
    """
    entry = keep_first(post_links, ["link"], ["sheet_row"], ["link", "post", "id"])
    joined = stored.join(entry, stored["postUrl"] == entry["link"], "left")
    def missing(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    return joined.select(
        "postUrl",
        "platform",
        F.when(F.col("link").isNotNull() & missing("postId"), F.col("id")).otherwise(F.col("postId")).alias("postId"),
        F.when(F.col("link").isNotNull() & missing("postName"), F.col("post"))
        .otherwise(F.col("postName"))
        .alias("postName"),
    )


def backfill_post_names(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Fill stored posts' missing ids and names from the lookup sheet, in place."""
    wh = seed_warehouse(spark, data_dir, "backfill-warehouse", warehouse)
    wh.replace("posts", backfill_posts(wh.read("posts"), read_post_links(spark, data_dir)))
    return wh.read("posts")


FOLLOWERS_PATTERN = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+) followers?\z"


def company_followers_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest parsable follower count per company page, as a number."""
    e = _read_e(spark, data_dir)
    text = F.trim(F.col("followersCount"))
    parsable = e.where(F.col("companyUrl").isNotNull() & text.rlike(FOLLOWERS_PATTERN)).select(
        "companyUrl",
        "export_id",
        "row_no",
        F.regexp_replace(F.substring_index(text, " ", 1), ",", "").try_cast("bigint").alias("followers"),
        F.col("exported_at").alias("as_of"),
    )
    # Numbers too long for a count are no follower text.
    parsable = parsable.where(F.col("followers").isNotNull())
    return keep_last(parsable, ["companyUrl"], ["export_id", "row_no"], ["companyUrl", "followers", "as_of"])


# How much of each platform the warehouse holds.
HOLDINGS_SQL = """
SELECT platform, count(DISTINCT profileLink) AS people, count(DISTINCT postId) AS engaged_posts,
  (SELECT count(DISTINCT postUrl) FROM posts) AS stored_posts,
  (SELECT count(DISTINCT companyId) FROM companies) AS stored_companies
FROM contacts GROUP BY platform
"""


def run_warehouse_sql(spark: SparkSession, contacts: DataFrame, companies: DataFrame, posts: DataFrame, sql: str) -> DataFrame:
    """Run caller SQL over the warehouse tables registered as contacts, companies, posts."""
    contacts.createOrReplaceTempView("contacts")
    companies.createOrReplaceTempView("companies")
    posts.createOrReplaceTempView("posts")
    return spark.sql(sql)


def warehouse_query(spark: SparkSession, data_dir: str, sql: str = HOLDINGS_SQL) -> DataFrame:
    """Run SQL over the landed warehouse tables (default: what it holds of each platform)."""
    return run_warehouse_sql(
        spark,
        read_table(spark, data_dir, "wh_contacts"),
        read_table(spark, data_dir, "wh_companies"),
        read_table(spark, data_dir, "wh_posts"),
        sql,
    )
