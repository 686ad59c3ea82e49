"""Headline extraction against Python's XML parser, feed by feed."""

import xml.etree.ElementTree as ET

import pytest

from conftest import data_dir
from gridcast.jobs import news


def _python_headlines(feeds, n=3):
    out = set()
    for f in feeds:
        if f.xml is None:
            continue
        try:
            root = ET.fromstring(f.xml)
        except ET.ParseError:
            continue
        channel = root.find("channel") if root.tag == "rss" else None
        items = channel.findall("item")[:n] if channel is not None else []
        if any(i.find("title") is None or i.find("description") is None for i in items):
            continue
        for pos, i in enumerate(items):
            title = i.find("title").text or ""
            desc = i.find("description").text or ""
            out.add((f.feed_id, pos, f"{title} - {desc}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_headlines_match_python_parser(spark, folder):
    feeds = spark.read.parquet(f"{data_dir(folder)}/news_feeds.parquet")
    got = {(r.feed_id, r.item_pos, r.headline) for r in news.land_news_headlines(spark, data_dir(folder)).collect()}
    want = _python_headlines(feeds.collect())
    assert got == want, (len(got), len(want), sorted(got ^ want)[:3])


def test_whole_documents_only(spark):
    """Made-up feeds: white space without end, a stylesheet, a document type, and two roots."""
    item = "<channel><item><title>{}</title><description>d</description></item></channel>"
    feed = f"<rss version='2.0'>{item}</rss>"
    xml = {
        "spaces": feed.format("spaces") + "\n" * 100_000,
        "stylesheet": "<?xml version='1.0'?>\n<?xml-stylesheet href='a.css'?>\n" + feed.format("stylesheet"),
        "doctype": "<!DOCTYPE rss [<!ELEMENT rss ANY>]>\n" + feed.format("doctype") + "<!-- end -->",
        "quoted": feed.format("<![CDATA[quoted]]>").replace(">d<", "><![CDATA[</rss>]]><"),
        "two roots": feed.format("one") + feed.format("two"),
        "text behind": feed.format("x") + "x",
        "cut off": feed.format("x")[:-3],
    }
    rows = [(i, "Z", None, x) for i, x in enumerate(xml.values())]
    feeds = spark.createDataFrame(rows, "feed_id bigint, zone string, fetched_at timestamp_ntz, xml string")
    got = {r.headline.split(" - ")[0] for r in news.headlines(feeds).collect()}
    assert got == {"spaces", "stylesheet", "doctype", "quoted"}


def test_event_narratives_match_python_formatting(spark):
    from zoneinfo import ZoneInfo

    from gridcast.jobs.features import build_master_features

    d = data_dir("sf0.001")
    tz = {r.zone: r.tz for r in spark.read.parquet(f"{d}/market_zones.parquet").collect()}
    master = {(r.zone, r.ts): r for r in build_master_features(spark, d).collect()}
    idx = news.event_narratives_index(spark, d).collect()
    assert idx, "the smallest tables hold extreme prices"
    for e in idx:
        m = master[(e.zone, e.ts)]
        local = e.ts.replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo(tz[e.zone])).strftime("%Y-%m-%d %H:%M:%S")
        q = "nan" if m.renewable_penetration is None else f"{m.renewable_penetration * 100:.1f}"
        want = (f"On {local}, the German electricity price hit {m.price_eur_mwh:.2f} EUR/MWh. Total renewable "
                f"generation was {m.total_renewable:.2f} MW against a grid load of "
                f"{m.total_renewable + m.residual_load:.2f} MW. The overall renewable penetration was {q}%.")
        assert e.text_context == want
        assert e.price == m.price_eur_mwh and (m.price_eur_mwh > 150 or m.price_eur_mwh < 0)
    widths = {len(e.vector) for e in idx}
    assert len(widths) == 1
