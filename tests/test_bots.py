import json

from pyspark.sql import functions as F

from shopflow.operators import bots, events as E
from shopflow.plans import behaviour
from shopflow.plans.agents import rules
from shopflow.plans.events import parsed
from tests.helpers import messages_df


def test_flags_a_crawler_that_hides_its_agent_and_few_others(spark, root):
    feats = bots.device_features(parsed(spark, root), rules(spark, root))
    crawler = feats.where("declared_bot = 1").orderBy(F.desc("events")).first()
    hidden = F.col("device_id") == crawler.device_id
    scored = bots.score_devices(
        feats.withColumn("declared_bot", F.when(hidden, 0).otherwise(F.col("declared_bot"))).checkpoint())
    assert scored.where(hidden).first().flagged
    assert scored.where("flagged").count() <= 0.02 * scored.count() + 1


def test_scores_every_device(spark, root):
    out = behaviour.bot_device_classifier(spark, root)
    devices = parsed(spark, root).where("device_id is not null and device_id <> ''").select("device_id").distinct()
    assert out.count() == devices.count()
    assert out.where("bot_score < 0 or bot_score > 1").count() == 0


def test_distinct_values_of_a_device_are_counted_exactly(spark):
    # made up for the test: one device with another address and product in every event
    log = messages_df(spark, [json.dumps({"device_id": "d", "ip": f"10.0.{i // 250}.{i % 250}", "product_id": str(i)}) for i in range(1500)])
    features = bots.device_features(E.parse_events(log), []).first()
    assert (features.distinct_ip_count, features.distinct_product_share) == (1500, 1)
