"""Payloads count only if they are one whole document: anything behind it makes them invalid."""

import pytest
from gridcast.jobs.news import headlines, scenario_texts

# Made-up payloads.
LABEL = '{"event_type": "Cold Snap", "impact_direction": "UP", "severity_score": 4}'


def test_feeds_must_be_one_rss_document_and_keep_their_spaces(spark):
    item = "<channel><item><title> A </title><description><![CDATA[ b ]]></description></item></channel>"
    bodies = [f'<?xml version="1.0"?>\n<rss version="2.0">{item}</rss>\n', f"<rss>{item}</rss> junk", f"<feed>{item}</feed>", None]
    rows = [(n, "Z", None, x) for n, x in enumerate(bodies)]
    found = headlines(spark.createDataFrame(rows, "feed_id long, zone string, fetched_at timestamp_ntz, xml string")).collect()
    assert [(r.feed_id, r.headline) for r in found] == [(0, " A  -  b ")]


def test_scenario_has_every_headline_of_the_newest_feed(spark):
    heads = spark.createDataFrame([(f, n, "Z", f"h{f}{n}") for f in (1, 2) for n in range(7)], "feed_id long, item_pos int, zone string, headline string")
    heads = heads.selectExpr("*", "timestamp_ntz'2025-01-01' AS fetched_at")
    zones = spark.createDataFrame([("Z",), ("Y",)], "zone string")
    snapshot = spark.createDataFrame([], "zone string, price_eur_mwh double, total_renewable double, load_mw double")
    found = dict(scenario_texts(snapshot, heads, zones).collect())
    assert found["Z"].endswith(": " + " | ".join(f"h2{n}" for n in range(7))) and "No recent headlines" in found["Y"]
