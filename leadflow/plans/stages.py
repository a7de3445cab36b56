"""Reports on the CRM's log of sales stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions.text import py_strip
from leadflow.operators import crm, stages
from leadflow.plans.crm import snapshot
from leadflow.sources.engagements import read_engagements
from leadflow.sources.tables import read_table


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many contacts move from each sales stage to which next one, and how long that takes."""
    return stages.stage_transitions(read_table(spark, data_dir, "crm_stage_changes"))


def linked_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vid, link) for CRM contacts with a profile link."""
    contacts = snapshot(spark, data_dir).select("vid", py_strip(crm.prop("hs_linkedin_url")).alias("link"))
    return contacts.where("link != ''")


def qualified_post_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which posts bring qualified leads, counted over the contacts who reacted before they qualified."""
    log = read_table(spark, data_dir, "crm_stage_changes")
    return stages.post_credit(linked_contacts(spark, data_dir), log, read_engagements(spark, data_dir))
