"""The enrichment job: CRM contacts to organization facts by email domain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import email_domain, py_strip
from leadflow.operators import crm
from leadflow.operators import enrich as en
from leadflow.operators.relational import ranked_first_n
from leadflow.schemas import ORG_RESPONSES
from leadflow.session import new_work_dir, stored
from leadflow.sinks.snapshot import StoredSnapshot
from leadflow.sources.engagements import read_engagements
from leadflow.sources.tables import read_table
from leadflow.sources.warehouse import Warehouse, batch_load_id


def org_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed lookup body parsed into the seven organization fields."""
    return en.parse_org_responses(read_table(spark, data_dir, "org_responses"))


def latest_org_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest successful lookup per domain, parsed."""
    return en.latest_org_per_domain(read_table(spark, data_dir, "org_responses"))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm.snapshot_contacts(read_table(spark, data_dir, "crm_pages"))


def contacts_with_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.contacts_with_email(snapshot(spark, data_dir))


def enriched_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot contacts with an email, joined to their domain's organization."""
    return en.enrich_contacts(contacts_with_email(spark, data_dir), latest_org_per_domain(spark, data_dir))


def enrich_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.update_payload(enriched_contacts(spark, data_dir))


def enrich_crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole enrichment: partial update records per contact.

    Writes the update outbox ({"properties": {...}} without null values) to
    a fresh folder and returns the update columns, both from one computation.
    """
    updates = stored(enrich_updates(spark, data_dir), "enrich-updates")
    out = new_work_dir(spark, "enrich")
    en.update_records_json(updates).write.parquet(f"{out}/outbox")
    return updates


def enrichment_batch_first_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` snapshot contacts with an email, in list order."""
    ce = contacts_with_email(spark, data_dir)
    first = ranked_first_n(ce, ["list_id", "page", "position"], n)
    return first.select("rank", "vid", "email")


def ok_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "org_responses")
        .where(F.col("status") == 200)
        .select(F.col("domain").alias("_ok_domain"))
        .distinct()
    )


def email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts per email domain with whether a usable lookup exists."""
    enriched = enriched_contacts(spark, data_dir)
    per_domain = enriched.groupBy("domain").agg(F.count_distinct("vid").alias("contacts"))
    ok = ok_domains(spark, data_dir)
    found = latest_org_per_domain(spark, data_dir).where("organization_found").select(
        F.col("domain").alias("_org_domain")
    )
    return (
        per_domain.join(ok, per_domain["domain"] == ok["_ok_domain"], "left")
        .join(found, per_domain["domain"] == found["_org_domain"], "left")
        .select(
            "domain",
            "contacts",
            F.col("_ok_domain").isNotNull().alias("has_response"),
            F.col("_org_domain").isNotNull().alias("has_organization"),
        )
    )


def queued_domains(enriched: DataFrame, responses: DataFrame) -> DataFrame:
    """Email domains without a successful lookup in ``responses``, with their contacts."""
    ok = responses.where("status = 200").select("domain").distinct()
    waiting = enriched.where("domain != ''").join(ok, "domain", "left_anti")
    return waiting.groupBy("domain").agg(F.count_distinct("vid").alias("contacts"))


def domains_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup queue: domains with no successful lookup yet, written for the fetcher."""
    responses = read_table(spark, data_dir, "org_responses")
    return stored(queued_domains(contacts_with_email(spark, data_dir), responses), "lookup-queue")


def fetch_organizations(
    spark: SparkSession, data_dir: str, ask: Callable[[DataFrame], DataFrame], responses: str | None = None
) -> DataFrame:
    """Ask for the organization of every queued domain and keep the answers.

    ``ask`` takes the distinct domains and returns domain, fetched_at, status
    and body for each; ``fetch_org_responses`` makes one from a function that
    looks up a single domain. Answers join the landed responses in the table
    at the location ``responses``, so the next run asks only for domains still
    without a success. Returns each asked domain with its answer.
    """
    table = Warehouse(spark, responses or new_work_dir(spark, "org-responses"), {"org_responses": ORG_RESPONSES})
    table.seed("org_responses", read_table(spark, data_dir, "org_responses"))
    queue = stored(
        queued_domains(contacts_with_email(spark, data_dir), table.read("org_responses")), "lookup-queue"
    )
    load_id = batch_load_id()
    table.append("org_responses", ask(queue.select("domain")), load_id, count=False)
    answers = en.parse_org_responses(table.load_rows("org_responses", load_id))
    return queue.join(answers, "domain").select("domain", "contacts", "status", "organization_found", "company_name")


def funding_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations reached through the CRM, summarized by funding stage."""
    enriched = enriched_contacts(spark, data_dir)
    vids = enriched.groupBy("domain").agg(F.count_distinct("vid").alias("_vids"))
    orgs = latest_org_per_domain(spark, data_dir).where("organization_found")
    joined = orgs.join(vids, "domain", "inner")
    return joined.groupBy("latest_funding_stage").agg(
        F.count("domain").alias("organizations"),
        F.sum("_vids").cast("bigint").alias("contacts"),
        F.sum("total_funding").cast("decimal(38,2)").alias("total_funding"),
    )


def account_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations behind CRM contacts: how many of their people engaged, with which posts, and their funding."""
    link = py_strip(crm.prop("hs_linkedin_url")).alias("link")
    email = crm.prop("email")
    people = snapshot(spark, data_dir).where(email.isNotNull()).select("vid", email_domain(email).alias("domain"), link)
    people = stored(people.where("domain IS NOT NULL"), "account-people")
    reactions = read_engagements(spark, data_dir).where("postUrl IS NOT NULL AND profileLink <> ''")
    reactions = reactions.groupBy(F.col("profileLink").alias("link"), "postUrl").agg(F.max("engaged_at").alias("at"))
    engaged = people.join(reactions, "link").groupBy("domain").agg(
        F.count_distinct("vid").alias("engaged_contacts"),
        F.count_distinct("postUrl").alias("posts"),
        F.max("at").alias("last_engaged_at"),
    )
    accounts = people.groupBy("domain").agg(F.count_distinct("vid").alias("contacts"))
    orgs = latest_org_per_domain(spark, data_dir).where("organization_found")
    return orgs.join(accounts, "domain").join(engaged, "domain", "left").select(
        "domain",
        "company_name",
        "latest_funding_stage",
        "total_funding",
        "contacts",
        F.coalesce("engaged_contacts", F.lit(0)).alias("engaged_contacts"),
        F.coalesce("posts", F.lit(0)).alias("posts"),
        "last_engaged_at",
    )


def snapshot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm.property_long(snapshot(spark, data_dir))


def patch_crm_snapshot(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Apply the enrichment's partial updates to the CRM snapshot.

    The landed pages stay as they are: the patched snapshot is written to
    ``location``, a new folder unless given. A location that holds a snapshot
    already keeps it, and only the parts that the updates change are rewritten.
    """
    kept = StoredSnapshot(spark, location or new_work_dir(spark, "crm-patched"))
    sent = en.updates_long(enrich_updates(spark, data_dir))
    if kept.folders():
        kept.patch(sent)
    else:
        kept.write(en.patch_snapshot(snapshot_long(spark, data_dir), sent))
    return kept.read()


def crm_patch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the enrichment would change: old and new value per contact and property."""
    return en.patch_changes(snapshot_long(spark, data_dir), en.updates_long(enrich_updates(spark, data_dir)))


def enrich_update_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update outbox: (record_key = vid as text, payload) without null values."""
    return en.update_records_json(enrich_updates(spark, data_dir))


def contact_employers(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The company that stored contacts work for, found by its name in their headline.

    Writes the stored contacts, with missing company ids filled in where a
    company was found, to ``location`` or to a fresh folder.
    """
    from leadflow.operators import employers

    contacts = read_table(spark, data_dir, "wh_contacts")
    found = stored(employers.find_employers(contacts, read_table(spark, data_dir, "wh_companies")), "employers")
    employers.fill_company_ids(contacts, found).write.parquet(location or new_work_dir(spark, "contacts-with-companies"))
    return found
