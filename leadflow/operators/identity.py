"""Connected components of the identity graph of CRM contacts and profiles.

Nodes are 'vid:<vid>' and 'link:<profile link>'. A vid links to its stripped
profile URL; vids sharing an email link through a hub node 'email:<address>'
instead of through every pair of vids, so a free-mail address shared by a
third of all contacts adds one edge per contact, not a quadratic number.
Hubs name no cluster and are left out of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import py_strip
from leadflow.operators.components import connected_components
from leadflow.session import stored


def identity_edges(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The vid nodes (node) and the edges (src, dst) of listed CRM contacts (vid, properties).

    A vid listed several times contributes the URL and email of every listing.
    """
    contacts = contacts.where(F.col("vid").isNotNull()).select(
        F.concat(F.lit("vid:"), F.col("vid").cast("string")).alias("node"),
        py_strip(F.col("properties")["hs_linkedin_url"]["value"]).alias("url"),
        F.lower(py_strip(F.col("properties")["email"]["value"])).alias("email"),
    )
    # The pages are read and checked once for all that follows.
    contacts = stored(contacts.distinct(), "identities")
    links = contacts.where("url != ''").select(
        F.col("node").alias("src"), F.concat(F.lit("link:"), F.col("url")).alias("dst")
    )
    emails = contacts.where(F.col("email").contains("@")).select(
        F.col("node").alias("src"), F.concat(F.lit("email:"), F.col("email")).alias("dst")
    )
    return contacts.select("node").distinct(), links.unionByName(emails)


def identity_clusters(contacts: DataFrame, e: DataFrame) -> DataFrame:
    """(node, cluster, size) for every vid and profile-link node; a cluster is named after its least node."""
    vids, edges = identity_edges(contacts)
    hub = F.col("node").startswith("email:")
    linked = stored(connected_components(edges).where(~hub), "linked-identities")
    clusters = linked.groupBy("component").agg(F.min("node").alias("cluster"), F.count("*").alias("size"))
    links = e.where(F.col("profileLink").isNotNull()).select(F.concat(F.lit("link:"), "profileLink").alias("node"))
    alone = vids.unionByName(links.distinct()).join(linked, "node", "left_anti")
    return (
        linked.join(clusters, "component")
        .select("node", "cluster", "size")
        .unionByName(alone.select("node", F.col("node").alias("cluster"), F.lit(1).cast("long").alias("size")))
    )


def merged_into(clusters: DataFrame) -> DataFrame:
    """(vid, survivor) for every CRM contact in ``clusters``: the least vid of a person survives."""
    contacts = clusters.where(F.col("node").startswith("vid:"))
    contacts = contacts.select("cluster", F.expr("substring(node, 5)").cast("long").alias("vid"))
    least = contacts.groupBy("cluster").agg(F.min("vid").alias("survivor"))
    return contacts.join(least, "cluster").select("vid", "survivor")


def merge_properties(properties: DataFrame, merges: DataFrame) -> DataFrame:
    """One record per person from ``properties`` (vid, property, value): vid, property, value, source_vid.

    A property comes from the person's least vid that has a value for it.
    ``hs_object_id`` is a contact's own number and is left out.
    """
    filled = properties.where("value != '' AND property != 'hs_object_id'").join(merges, "vid")
    best = filled.groupBy("survivor", "property").agg(F.min(F.struct("vid", "value")).alias("best"))
    return best.select(
        F.col("survivor").alias("vid"), "property", F.col("best.value").alias("value"), F.col("best.vid").alias("source_vid")
    )
