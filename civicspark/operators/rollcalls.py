"""Roll-call operators over a log of fetched responses.

Instead of walking the vote site one request at a time, the crawl is a table of responses
(menu probes, menus, vote documents). Sessions, menus and votes are matched by URL with
equi-joins; the "latest good response" picks are partially aggregated ``max_by``, so the many
polls of one menu combine map-side. XML bodies are converted once by the Arrow-batched converter,
and menu entries are read from the converted JSON as variants, so a menu with one vote and a menu
with many give rows the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.xmljson import xml_to_json_col

# URL shapes of the vote site: menus per (congress, session) and one document per vote.
MENU_URL = r"^(.*)roll_call_lists/vote_menu_([0-9]+)_([0-9]+)\.xml$"
VOTE_URL = r"roll_call_votes/vote[0-9]+/vote_([0-9]+)_([0-9]+)_([0-9]+)\.xml$"

DEFAULT_CONGRESSES = (114, 115, 116)
DEFAULT_SESSIONS = (1, 2)

MENU_FIELDS = ["vote_number", "vote_date", "question", "result"]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``kind`` (``menu``, ``vote`` or null) and the congress, session and vote
    number read from the URL (vote numbers stay text)."""
    is_menu = F.col("url").rlike(MENU_URL)
    is_vote = F.col("url").rlike(VOTE_URL)
    return responses.select(
        "*",
        F.when(is_menu, F.lit("menu")).when(is_vote, F.lit("vote")).alias("kind"),
        F.when(is_menu, F.regexp_extract("url", MENU_URL, 2))
        .when(is_vote, F.regexp_extract("url", VOTE_URL, 1))
        .cast("int")
        .alias("congress"),
        F.when(is_menu, F.regexp_extract("url", MENU_URL, 3))
        .when(is_vote, F.regexp_extract("url", VOTE_URL, 2))
        .cast("int")
        .alias("session"),
        F.when(is_vote, F.regexp_extract("url", VOTE_URL, 3)).alias("vote_number"),
    )


def _good_get(df: DataFrame) -> DataFrame:
    return df.where((F.col("method") == "GET") & (F.col("status") == 200))


def latest(df: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """The row with the greatest (fetched_at, fetch_id) per ``keys``, carrying ``carry`` columns."""
    pick = F.max_by(F.struct(*carry), F.struct("fetched_at", "fetch_id"))
    return df.groupBy(*keys).agg(pick.alias("_l")).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in carry])


def _element_text(e: Column, key: str) -> Column:
    """Text of child ``key`` of variant ``e``: its ``#text`` when an object, else its string."""
    path = f"$['{key}']"
    as_object = F.try_variant_get(e, path, "map<string,variant>")
    return F.coalesce(
        F.try_variant_get(e, f"{path}['#text']", "string"),
        F.when(as_object.isNull(), F.try_variant_get(e, path, "string")),
    )


def menu_entries(menus: DataFrame, fields: list[str] = MENU_FIELDS) -> DataFrame:
    """One row per ``vote`` listed in each well-formed ``vote_summary`` menu body.

    Input needs column ``body``; output keeps the input columns and adds ``position`` (from 1)
    and the trimmed texts of ``fields``. Unreadable bodies and other roots give no row.
    """
    converted = menus.withColumn("_c", xml_to_json_col("body"))
    doc = F.parse_json(F.col("_c.json"))
    summary = F.try_variant_get(doc, "$.vote_summary", "variant")
    listed = F.try_variant_get(summary, "$.votes.vote", "variant")
    as_array = F.coalesce(
        F.try_variant_get(listed, "$", "array<variant>"), F.when(listed.isNotNull(), F.array(listed))
    )
    cols = [c for c in menus.columns if c != "body"]
    exploded = converted.where(F.col("_c.error").isNull() & summary.isNotNull()).select(
        *cols, F.posexplode(as_array).alias("_pos", "_e")
    )
    return exploded.select(
        *cols,
        (F.col("_pos") + 1).alias("position"),
        *[_element_text(F.col("_e"), f).alias(f) for f in fields],
    )


def vote_url(menu_url: Column, congress: Column, session: Column, number: Column) -> Column:
    """The vote document URL next to a menu URL: ``roll_call_votes/vote{c}{s}/vote_{c}_{s}_{n}.xml``."""
    base = F.regexp_extract(menu_url, MENU_URL, 1)
    c, s = congress.cast("string"), session.cast("string")
    return F.concat(base, F.lit("roll_call_votes/vote"), c, s, F.lit("/vote_"), c, F.lit("_"), s, F.lit("_"), number, F.lit(".xml"))


def available_sessions(responses: DataFrame) -> DataFrame:
    """Per crawl and session with any menu response: whether a ``HEAD`` answered 200."""
    r = classify_responses(responses).where(F.col("kind") == "menu")
    return r.groupBy("crawl_id", "congress", "session").agg(
        F.bool_or((F.col("method") == "HEAD") & (F.col("status") == 200)).alias("available")
    )


def session_grid(spark: SparkSession, congresses, sessions) -> DataFrame:
    """The (congress, session) pairs to fetch, built from the two parameter lists."""
    pairs = [(int(c), int(s)) for c in congresses for s in sessions]
    return spark.createDataFrame(pairs, "congress int, session int")


def roll_calls(responses: DataFrame, grid: DataFrame | None) -> DataFrame:
    """One row per vote listed in each crawl's latest good menu of every available session,
    with the vote document (as JSON) from the same crawl, or null when it was never fetched
    successfully or is not well-formed XML.

    ``grid`` limits the sessions; None takes every session that appears in a menu URL.
    """
    r = classify_responses(responses)
    menus = r.where(F.col("kind") == "menu")
    if grid is not None:
        menus = menus.join(grid, ["congress", "session"], "left_semi")
    available = (
        menus.where((F.col("method") == "HEAD") & (F.col("status") == 200))
        .select("crawl_id", "congress", "session")
        .distinct()
    )
    latest_menu = latest(_good_get(menus), ["crawl_id", "congress", "session"], ["url", "body"]).join(
        available, ["crawl_id", "congress", "session"], "left_semi"
    )
    listed = (
        menu_entries(latest_menu)
        .where(F.col("vote_number").isNotNull())
        .select("crawl_id", "congress", "session", "url", "vote_number")
        .dropDuplicates(["crawl_id", "congress", "session", "vote_number"])
        .withColumn("vote_url", vote_url(F.col("url"), F.col("congress"), F.col("session"), F.col("vote_number")))
    )
    votes = latest(_good_get(r.where(F.col("kind") == "vote")), ["crawl_id", "url"], ["body"])
    votes = votes.select(
        "crawl_id", F.col("url").alias("vote_url"), xml_to_json_col("body")["json"].alias("json")
    )
    return listed.join(votes, ["crawl_id", "vote_url"], "left").select(
        "crawl_id",
        "congress",
        "session",
        "vote_number",
        F.concat_ws("_", F.col("congress").cast("string"), F.col("session").cast("string"), "vote_number").alias(
            "name"
        ),
        "json",
    )


def newest_menus(responses: DataFrame, keys: list[str]) -> DataFrame:
    """The newest readable menu per ``keys``, with its ``url`` and ``body``, even if it lists no vote."""
    menus = _good_get(classify_responses(responses).where(F.col("kind") == "menu"))
    is_menu = F.try_variant_get(F.parse_json(xml_to_json_col("body")["json"]), "$", "map<string,variant>")
    return latest(menus.where(F.array_contains(F.map_keys(is_menu), "vote_summary")), keys, ["url", "body"])


def refetch_list(responses: DataFrame) -> DataFrame:
    """Votes listed in the newest readable menu of each session that no crawl ever fetched
    successfully as well-formed XML."""
    r = classify_responses(responses)
    menus = _good_get(r.where(F.col("kind") == "menu"))
    is_menu = F.try_variant_get(F.parse_json(xml_to_json_col("body")["json"]), "$.vote_summary", "variant").isNotNull()
    newest = latest(menus.where(is_menu), ["congress", "session"], ["url", "body"])
    listed = (
        menu_entries(newest)
        .where(F.col("vote_number").isNotNull())
        .select(
            "congress",
            "session",
            "vote_number",
            vote_url(F.col("url"), F.col("congress"), F.col("session"), F.col("vote_number")).alias("url"),
        )
        .dropDuplicates(["congress", "session", "vote_number"])
    )
    good = (
        _good_get(r.where(F.col("kind") == "vote"))
        .where(xml_to_json_col("body")["error"].isNull())
        .select("url")
        .distinct()
    )
    return listed.join(good, "url", "left_anti").select("congress", "session", "vote_number", "url")
