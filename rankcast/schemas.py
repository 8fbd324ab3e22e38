"""Explicit schemas of every input table and of the feed's JSON shapes.

Tables are always read with these schemas, never by inference, so a dirty file
cannot change a column's type from one run to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

LEAGUES = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("league_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("clubs_per_season", T.IntegerType()),
    T.StructField("games_per_club", T.IntegerType()),
    T.StructField("first_season", T.IntegerType()),
    T.StructField("logo_url", T.StringType()),
])

CLUBS = T.StructType([
    T.StructField("club_id", T.LongType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("club_name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("founded", T.IntegerType()),
    T.StructField("in_current_season", T.BooleanType()),
    T.StructField("logo_url", T.StringType()),
])

# A history file as it is kept: season is raw text ("2019", "019", " 2019",
# "2019/20"), names are unnormalized.
STANDING_HISTORY = T.StructType([
    T.StructField("season", T.StringType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("goals_for", T.IntegerType()),
    T.StructField("goals_against", T.IntegerType()),
    T.StructField("win", T.IntegerType()),
    T.StructField("draw", T.IntegerType()),
    T.StructField("lose", T.IntegerType()),
])

# One landing record per document received by the HTTP endpoint.
FEED_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("received_at", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Topic records as a message broker hands them over.
STANDING_EVENTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

CHAT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("command", T.StringType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("club_name", T.StringType()),
    T.StructField("win", T.IntegerType()),
    T.StructField("draw", T.IntegerType()),
    T.StructField("lose", T.IntegerType()),
    T.StructField("goals_for", T.IntegerType()),
    T.StructField("goals_against", T.IntegerType()),
])

# History lines that land after the history was first loaded.
HISTORY_ADDITIONS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    *STANDING_HISTORY.fields,
])

TABLES = {
    "leagues": LEAGUES,
    "clubs": CLUBS,
    "standing_history": STANDING_HISTORY,
    "feed_fetches": FEED_FETCHES,
    "standing_events": STANDING_EVENTS,
    "chat_requests": CHAT_REQUESTS,
    "history_additions": HISTORY_ADDITIONS,
}
