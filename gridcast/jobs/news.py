"""News and retrieval jobs: headlines, classifier labels, the event index and commentary texts."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridcast.functions import text
from gridcast.jobs.common import Job
from gridcast.jobs.features import master_table
from gridcast.plans.features import with_local_time
from gridcast.session import ship_by_value
from gridcast.sources import store

_RSS_SCHEMA = "channel struct<item: array<struct<title: string, description: string>>>"
# What may hold any text, tags included, and says nothing about a document's structure.
_OPAQUE = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"
# One rss element is all of the document, but for white space, instructions and a document type. The groups are
# possessive: they neither go back nor nest, however much white space a feed ends with.
_WHOLE_RSS = (r"(?s)\A\uFEFF?(?:\s++|<\?.*?\?>|<!DOCTYPE[^>\[]*+(?:\[[^\]]*+\])?+[^>]*+>)*+"
              r"<rss[\s>].*</rss\s*+>(?:\s++|<\?.*?\?>)*+\z")

Encoder = Callable[[DataFrame], DataFrame]  # adds ``vector`` (ARRAY<FLOAT>, one width) for ``text_context``


def headlines(feeds: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` items of each feed as 'title - description' (feeds that do not parse give none).

    A feed whose first ``n`` items include one without a title or description
    element gives no rows.  Parsing is the JVM XML reader (``from_xml``).
    """
    tags = F.regexp_replace("xml", _OPAQUE, "")
    whole = tags.rlike(_WHOLE_RSS) & (F.regexp_count(tags, F.lit(r"</rss\s*+>")) == 1)
    parsed = feeds.where(whole).select(
        "feed_id", "zone", "fetched_at", F.from_xml("xml", _RSS_SCHEMA, {"ignoreSurroundingSpaces": "false"}).alias("x"))
    items = F.slice(F.col("x.channel.item"), 1, n)
    complete = F.forall(items, lambda i: i["title"].isNotNull() & i["description"].isNotNull())
    ok = parsed.where(F.col("x.channel.item").isNotNull() & complete)
    return ok.select("feed_id", "zone", "fetched_at", F.posexplode(items).alias("item_pos", "i")).select(
        "feed_id", F.col("item_pos").cast("int"), "zone", "fetched_at",
        F.concat(F.col("i.title"), F.lit(" - "), F.col("i.description")).alias("headline"))


def land_news_headlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first three headlines of each fetched news feed."""
    return headlines(Job(spark, sf_dir).read("news_feeds"))


# Keywords of the built-in headline classifier: (event type, price direction, words).
KEYWORD_RULES = [
    ("Supply Outage", "UP", ("outage", "shutdown", "strike", "ausfall", "panne")),
    ("Cold Snap", "UP", ("cold", "frost", "kälte", "froid")),
    ("Gas Price Rally", "UP", ("gas", "lng")),
    ("Renewable Surplus", "DOWN", ("wind", "solar", "sun", "sonne", "éolien")),
    ("Demand Dip", "DOWN", ("holiday", "feiertag", "férié", "mild")),
]


def keyword_classifier(headline: str) -> str:
    """Default classifier: a JSON label from keyword rules (a stand-in for a hosted model)."""
    h = (headline or "").lower()
    for event, direction, words in KEYWORD_RULES:
        if any(w in h for w in words):
            return f'{{"event_type": "{event}", "impact_direction": "{direction}", "severity_score": 3}}'
    return '{"event_type": "Market Update", "impact_direction": "FLAT", "severity_score": 1}'


def classify(df: DataFrame, classifier: Callable[[str], str] = keyword_classifier) -> DataFrame:
    """Apply a caller's classifier to each headline in Arrow batches; a failing call gives NULL.

    The classifier is shipped to the Python workers by value, so they need
    no copy of this package.
    """
    ship_by_value(classifier)
    def run(batches):
        for b in batches:
            out = []
            for h in b["headline"]:
                try:
                    out.append(classifier(h))
                except Exception:
                    out.append(None)
            yield b.assign(body=pd.Series(out, dtype="object"))

    schema = StructType(df.schema.fields + [StructField("body", StringType(), True)])
    return df.mapInPandas(run, schema)


def classify_headlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send each extracted headline to the classifier and keep its raw reply."""
    return classify(headlines(Job(spark, sf_dir).read("news_feeds")))


def embed_text(df: DataFrame) -> DataFrame:
    """Adds ``vector``: the market situation that ``text_context`` states, as price, renewables and load.

    Prices count in hundreds of EUR/MWh and power in tens of GW; a figure that
    the text lacks counts as 0.  Equal texts get equal vectors, and so few
    dimensions let the search leave out most of the index.
    """
    number = r"(-?\d+(?:\.\d+)?)"

    def figure(pattern: str, unit: float) -> F.Column:
        found = F.regexp_extract("text_context", pattern, 1)
        return F.coalesce(F.nullif(found, F.lit("")).cast("double"), F.lit(0.0)) / unit

    return df.withColumn("vector", F.array(
        figure(number + " EUR/MWh", 100.0), figure("renewable[a-z ]*" + number + " MW", 10_000.0),
        figure("load [a-z ]*" + number + " MW", 10_000.0)).cast("array<float>"))


WORD_BUCKETS = 384


def embed_words(df: DataFrame) -> DataFrame:
    """Adds ``vector``: how often each word of ``text_context`` occurs, hashed into 384 places and scaled to length 1.

    It tells texts apart by their words, not by their meaning.  A text without
    a word, or no text, gets zeros.
    """
    from pyspark.ml.feature import HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array

    words = F.filter(F.split(F.lower(F.coalesce("text_context", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    counted = HashingTF(numFeatures=WORD_BUCKETS, inputCol="_words", outputCol="_counts").transform(df.withColumn("_words", words))
    scaled = Normalizer(inputCol="_counts", outputCol="_scaled").transform(counted)
    return scaled.withColumn("vector", vector_to_array("_scaled", "float32")).drop("_words", "_counts", "_scaled")


def extreme_events(master: DataFrame, hi: float = 150.0, lo: float = 0.0) -> DataFrame:
    """Rows with price, renewables and residual load known and a price above ``hi`` or below ``lo``."""
    need = ["price_eur_mwh", "total_renewable", "residual_load"]
    return master.dropna(subset=need).where((F.col("price_eur_mwh") > hi) | (F.col("price_eur_mwh") < lo))


def event_index(master: DataFrame, zones: DataFrame, encode: Encoder = embed_text) -> DataFrame:
    """The narrative of every extreme price event with its vector from ``encode``."""
    ev = with_local_time(extreme_events(master), zones)
    ev = ev.select("zone", "ts", F.col("price_eur_mwh").alias("price"),
                   text.event_narrative(F.col("local_ts")).alias("text_context"))
    return encode(ev).select("zone", "ts", "price", "text_context", "vector")


def event_narratives_index(spark: SparkSession, sf_dir: str, encode: Encoder = embed_text) -> DataFrame:
    """Build and store the searchable index of extreme price events (replacing the old one)."""
    job = Job(spark, sf_dir)
    path = job.path("event_index")
    store.replace_table(event_index(master_table(job), job.read("market_zones"), encode), path)
    return spark.read.parquet(path)


# ---- commentary ------------------------------------------------------------------------
def scenario_texts(snapshot: DataFrame, heads: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone: current price, renewables, load and all headlines of the zone's newest feed, with fallbacks."""
    feeds = heads.groupBy("zone", "fetched_at", "feed_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("item_pos", "headline"))), lambda s: s["headline"]), " | ").alias("news"))
    recent = feeds.groupBy("zone").agg(F.max_by("news", F.struct("fetched_at", "feed_id")).alias("news"))
    z = zones.select("zone").join(snapshot, "zone", "left").join(recent, "zone", "left")
    market = F.when(
        F.col("price_eur_mwh").isNotNull(),
        F.concat(F.lit("Current price "), text.fmt_or_na(F.col("price_eur_mwh"), 2), F.lit(" EUR/MWh, renewables "),
                 text.fmt_or_na(F.col("total_renewable"), 0), F.lit(" MW, load "), text.fmt_or_na(F.col("load_mw"), 0),
                 F.lit(" MW.")),
    ).otherwise(F.lit("No current market snapshot is available."))
    news = F.coalesce(F.concat(F.lit(" Recent headlines: "), F.col("news")),
                      F.lit(" No recent headlines are available."))
    return z.select("zone", F.concat(market, news).alias("scenario"))


def market_scenario_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A commentary text per zone of the market snapshot and recent headlines."""
    from gridcast.jobs.quality import latest_complete

    job = Job(spark, sf_dir)
    return scenario_texts(latest_complete(master_table(job)), headlines(job.read("news_feeds")),
                          job.read("market_zones"))


# ---- retrieval ---------------------------------------------------------------------------
def event_index_of(job: Job) -> DataFrame:
    path = job.path("event_index")
    if not job.exists("event_index"):
        store.replace_table(event_index(master_table(job), job.read("market_zones")), path)
    return job.spark.read.parquet(path)


def similar_past_events(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """For each indexed event, its ``k`` nearest indexed events by exact Euclidean distance."""
    from gridcast.operators.retrieval import nearest

    idx = event_index_of(Job(spark, sf_dir))
    queries = idx.select(F.col("zone").alias("query_zone"), F.col("ts").alias("query_ts"), "vector")
    return nearest(queries, idx, k)


def news_matches(heads: DataFrame, master: DataFrame, zones: DataFrame, k: int = 3, encode: Encoder = embed_words) -> DataFrame:
    """Each headline with its vector and its ``k`` most similar price events of the same zone.

    Headlines and events go through the same encoder.  Equal headlines of a
    zone are searched once.  Without an event in the zone, ``matches`` is empty.
    """
    from gridcast.operators.retrieval import nearest_in_zone

    distinct = encode(heads.select("zone", F.col("headline").alias("text_context")).distinct())
    queries = distinct.select("zone", F.col("text_context").alias("query"), F.col("vector").cast("array<float>").alias("vector"))
    index = event_index(master, zones, encode)
    found = queries.join(nearest_in_zone(queries, index, k), ["zone", "query"], "left").withColumnRenamed("query", "headline")
    none = F.array().cast("array<struct<ts: timestamp_ntz, text_context: string, distance: double>>")
    return heads.join(found, ["zone", "headline"]).select(
        "feed_id", "item_pos", "zone", "headline", "vector", F.coalesce("matches", none).alias("matches"))


def match_news_to_events(spark: SparkSession, sf_dir: str, k: int = 3, encode: Encoder = embed_words) -> DataFrame:
    """For every headline, the ``k`` past price events of its zone whose narrative is most similar to it."""
    job = Job(spark, sf_dir)
    return news_matches(headlines(job.read("news_feeds")), master_table(job), job.read("market_zones"), k, encode)


PROMPT_HEAD = "You are an energy-market analyst. Current market scenario:\n"
PROMPT_TAIL = ("\n\nUsing the scenario and the similar past events, explain the likely direction of the "
               "day-ahead price over the next 24 hours and the main risks.")


def prompts(scenarios: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Scenario plus retrieved narratives in rank order, set into one prompt per zone."""
    ev = (neighbours.groupBy("query_zone")
          .agg(F.array_sort(F.collect_list(F.struct("rank", "text_context"))).alias("_ev"))
          .select(F.col("query_zone").alias("zone"), F.array_join(F.transform(
              "_ev", lambda e: F.concat(e["rank"].cast("string"), F.lit(". "), e["text_context"])), "\n")
              .alias("evidence")))
    s = scenarios.join(ev, "zone", "left")
    return s.select("zone", "scenario", F.concat(
        F.lit(PROMPT_HEAD), F.col("scenario"), F.lit("\n\nSimilar past events:\n"),
        F.coalesce(F.col("evidence"), F.lit("None found.")), F.lit(PROMPT_TAIL)).alias("prompt"))


def evidence_prompts(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Each zone's scenario and its k most similar past events (by the scenario's embedding) as a prompt."""
    from gridcast.jobs.quality import latest_complete
    from gridcast.operators.retrieval import nearest

    job = Job(spark, sf_dir)
    scen = scenario_texts(latest_complete(master_table(job)), headlines(job.read("news_feeds")),
                          job.read("market_zones"))
    qv = embed_text(scen.withColumnRenamed("scenario", "text_context")).select(
        F.col("zone").alias("query_zone"), F.lit("1970-01-01").cast("timestamp_ntz").alias("query_ts"), "vector")
    return prompts(scen, nearest(qv, event_index_of(job), k))


# ---- analyst replies -----------------------------------------------------------------------
REPLY_SCHEMA = StructType([StructField(c, StringType(), True) for c in ("prompt_key", "reply")])
FALLBACK_REPLY = "Market analysis is currently unavailable."


def outline_analyst(prompt: str) -> str:
    """Default analyst: repeats the scenario and counts the evidence (a stand-in for a hosted model)."""
    scenario = prompt.removeprefix(PROMPT_HEAD).split("\n\n")[0]
    events = [line for line in prompt.split("\n") if ". On " in line]
    return f"{scenario} Similar past price events on record: {len(events)}."


def ask(asked: DataFrame, analyst: Callable[[str], str], tries: int = 3) -> DataFrame:
    """Adds ``reply``: the analyst's answer to each ``prompt``, or NULL once ``tries`` calls in a row failed or gave no text."""
    ship_by_value(analyst)

    def run(batches):
        for b in batches:
            replies = []
            for prompt in b["prompt"]:
                reply = None
                for _ in range(tries):
                    try:
                        reply = analyst(prompt) or None
                    except Exception:
                        continue
                    if reply:
                        break
                replies.append(reply)
            yield b.assign(reply=pd.Series(replies, dtype="object"))

    return asked.mapInPandas(run, StructType([*asked.schema.fields, StructField("reply", StringType(), True)]))


def answered(prompts_: DataFrame, path: str, analyst: Callable[[str], str] = outline_analyst, tries: int = 3) -> DataFrame:
    """The prompts (zone, prompt) with the analyst's reply, asking only what the reply table at ``path`` doesn't hold.

    Replies are stored under a digest of their prompt.  A failed call stores
    nothing, so that the next run tries it again, and gives the fallback text.
    """
    spark = prompts_.sparkSession
    keyed = prompts_.select("zone", "prompt", F.sha2("prompt", 256).alias("prompt_key"))
    known = store.read_parquet(spark, path, REPLY_SCHEMA)
    new = keyed.select("prompt_key", "prompt").dropDuplicates(["prompt_key"]).join(known, "prompt_key", "left_anti")
    ask(new, analyst, tries).where(F.col("reply").isNotNull()).select("prompt_key", "reply").write.mode("append").parquet(path)
    replies = store.read_parquet(spark, path, REPLY_SCHEMA).groupBy("prompt_key").agg(F.min("reply").alias("reply"))
    return keyed.join(replies, "prompt_key", "left").select(
        "zone", "prompt", F.coalesce("reply", F.lit(FALLBACK_REPLY)).alias("analysis"), F.col("reply").isNotNull().alias("answered"))


def market_analyst_replies(spark: SparkSession, sf_dir: str, analyst: Callable[[str], str] = outline_analyst,
                           replies: str | None = None) -> DataFrame:
    """Each zone's market analysis by a language model that the caller supplies as a function of the prompt.

    Replies lie at ``replies`` (by default in the job store); a later run sends only prompts that are new.
    """
    path = replies or Job(spark, sf_dir).path("analyst_replies")
    return answered(evidence_prompts(spark, sf_dir), path, analyst)
