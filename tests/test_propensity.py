"""The stage model separates qualified from other people on held-out rows."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from leadflow.operators import propensity
from tests.builders import crm_pages_df, engagement_rows, engagements_df


def test_held_out_auc(spark):
    rng = random.Random(3)
    lines, contacts = [], []
    for i in range(400):
        qualified = i % 3 == 0
        posts = rng.randint(4, 9) if qualified else rng.randint(1, 4)
        for p in range(posts):
            lines.append(dict(profileLink=f"https://social.example/in/u{i}", postUrl=f"post{p}",
                              reactionType="Celebrate" if qualified else "Like",
                              degree="1st" if qualified and rng.random() < 0.7 else "3rd+"))
        stage = "Qualified" if qualified else rng.choice(["New", "Contacted", "Closed Lost"])
        contacts.append((i, {"hs_linkedin_url": f" https://social.example/in/u{i} ", "organic_social_stage": stage}))
    # An odd row: an engaged person without a CRM record, and a CRM record with no stage.
    lines.append(dict(profileLink="https://social.example/in/nobody", postUrl="post1"))
    contacts.append((999, {"hs_linkedin_url": "https://social.example/in/u1"}))
    e = engagements_df(spark, engagement_rows(lines))
    from leadflow.operators.crm import snapshot_contacts

    labels = propensity.stage_labels(snapshot_contacts(crm_pages_df(spark, [(1, 0, False, 0, contacts)])))
    features = propensity.engagement_features(e)
    train_people, test_people = labels.randomSplit([0.7, 0.3], seed=11)
    _, model = propensity.train_and_score(features, train_people)
    held = model.transform(features.join(test_people, "profileLink"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held)
    assert auc > 0.9
    scores, _ = propensity.train_and_score(features, labels)
    assert scores.count() == features.count() == 401
    assert scores.where("profileLink = 'https://social.example/in/nobody'").first().label is None
