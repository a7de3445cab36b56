"""Stage propensity: which engaged people become qualified leads.

Features describe how a person engaged (posts, sightings, exports, reaction
mix, network degree, whether the profile is a company page). People the CRM
already holds, matched by their stripped profile URL, give the labels: 1 when
their sales stage is Qualified, 0 for any other known stage. A logistic
regression (Spark ML, trained on the cluster) then scores every engaged
person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import py_strip
from leadflow.operators.relational import keep_last

# Sales stages recorded in the CRM; the positive class is the qualified stage.
QUALIFIED_STAGE = "Qualified"
LOST_STAGE = "Closed Lost"
# Reaction types the features count separately.
REACTIONS = ("Like", "Celebrate", "Support", "Love", "Insightful", "Funny")

FEATURES = [
    "posts",
    "lines",
    "exports",
    "company_page",
    "degree_1",
    "degree_2",
    "headline_length",
] + [f"r_{r.lower()}" for r in REACTIONS]


def engagement_features(e: DataFrame) -> DataFrame:
    """One feature row per profileLink."""
    lines = e.where(F.col("profileLink").isNotNull())
    agg = lines.groupBy("profileLink").agg(
        F.count_distinct("postUrl").cast("double").alias("posts"),
        F.count("*").cast("double").alias("lines"),
        F.count_distinct("export_id").cast("double").alias("exports"),
        F.max(F.col("companyUrl").isNotNull().cast("double")).alias("company_page"),
        *[
            F.sum((F.lower(F.col("reactionType")) == r.lower()).cast("double")).alias(f"r_{r.lower()}")
            for r in REACTIONS
        ],
    )
    last = keep_last(lines, ["profileLink"], ["export_id", "row_no"], ["profileLink", "degree", "occupation"])
    last = last.select(
        "profileLink",
        (F.col("degree") == "1st").cast("double").alias("degree_1"),
        (F.col("degree") == "2nd").cast("double").alias("degree_2"),
        F.coalesce(F.length("occupation"), F.lit(0)).cast("double").alias("headline_length"),
    )
    return agg.join(last, "profileLink").fillna(0.0, subset=FEATURES)


def stage_labels(snapshot: DataFrame) -> DataFrame:
    """(profileLink, label) for CRM contacts whose sales stage is final: won or lost.

    The outcome of all other stages is still open.
    """
    stage = F.col("properties")["organic_social_stage"]["value"]
    url = py_strip(F.col("properties")["hs_linkedin_url"]["value"])
    labelled = snapshot.where(stage.isin(QUALIFIED_STAGE, LOST_STAGE) & url.isNotNull() & (url != "")).select(
        url.alias("profileLink"), (stage == QUALIFIED_STAGE).cast("double").alias("label")
    )
    return labelled.groupBy("profileLink").agg(F.max("label").alias("label"))


def train_and_score(features: DataFrame, labels: DataFrame, seed: int = 7):
    """Fit the model on labelled people and score everyone.

    Returns (scores, model) with scores (profileLink, label, score).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    train = features.join(labels, "profileLink")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(features.join(labels, "profileLink", "left"))
    prob = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select("profileLink", "label", prob.alias("score")), model
