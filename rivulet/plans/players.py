"""Jobs over landed player lines and the static player attribute table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import players as PL
from rivulet.plans.common import PLAYER_ATTRIBUTES, PLAYER_LINES
from rivulet.sources.tables import read_table
from rivulet.functions.time import utc_text

LEFT_KEY = "Player_Fifa_Id"
RIGHT_KEY = "player_fifa_api_id"


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return PL.decode_player_lines(PL.body_lines(read_table(spark, base, PLAYER_LINES)))


def player_body_lines(spark: SparkSession, base: str) -> DataFrame:
    """Player file lines without header and empty lines."""
    return PL.body_lines(read_table(spark, base, PLAYER_LINES)).select("source_file", "line_no", "value")


def player_line_decode(spark: SparkSession, base: str) -> DataFrame:
    """Player lines typed by position."""
    return _decoded(spark, base)


def player_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Player lines that cannot be typed completely."""
    return PL.player_line_rejects(read_table(spark, base, PLAYER_LINES))


def player_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Typed player lines joined to their attribute rows by fifa id."""
    players = _decoded(spark, base).drop("source_file", "line_no")
    attributes = read_table(spark, base, PLAYER_ATTRIBUTES)
    return PL.enrich(players, attributes, LEFT_KEY, RIGHT_KEY)


def player_current_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each player's details, latest assessment, best rating and last change."""
    players = _decoded(spark, base).drop("source_file", "line_no")
    return PL.current_profiles(players, read_table(spark, base, PLAYER_ATTRIBUTES))


def player_unmatched(spark: SparkSession, base: str) -> DataFrame:
    """Player lines the enrichment join drops."""
    return PL.unmatched(_decoded(spark, base), read_table(spark, base, PLAYER_ATTRIBUTES), LEFT_KEY, RIGHT_KEY)


def player_window_assign(spark: SparkSession, base: str) -> DataFrame:
    """The 30-day birthday window of each decoded line."""
    windowed = PL.birthday_window(_decoded(spark, base))
    return windowed.select(
        "source_file", "line_no", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    )


def _matched(spark: SparkSession, base: str) -> DataFrame:
    """Player lines with an attribute row, once each: a maximum needs no more."""
    keys = read_table(spark, base, PLAYER_ATTRIBUTES).select(RIGHT_KEY)
    return _decoded(spark, base).join(keys, F.col(LEFT_KEY) == F.col(RIGHT_KEY), "left_semi")


def player_window_max(spark: SparkSession, base: str) -> DataFrame:
    """Tallest enriched player per 30-day birthday window."""
    return PL.window_max(_matched(spark, base)).orderBy("window_start", "window_end", "max_height")


def player_window_max_text(spark: SparkSession, base: str) -> DataFrame:
    """As player_window_max, with window bounds as UTC text."""
    return (
        PL.window_max(_matched(spark, base))
        .select(utc_text(F.col("window_start")).alias("start"), utc_text(F.col("window_end")).alias("end"), "max_height")
        .orderBy("start", "end", "max_height")
    )


# Reference statements over the landed tables (DuckDB dialect).  A number
# token is optional white space and sign, digits and/or a fraction, then
# white space; it is truncated toward zero.
_PLAYER_TOKENS_OF = r"""
lines AS (
    SELECT source_file, line_no, string_split(value, ',') AS t
    FROM player_lines
    WHERE {lines}
),
toks AS (
    SELECT source_file, line_no, i, t[i] AS tok FROM lines, range(1, 8) r(i)
),
typed AS (
    SELECT source_file, line_no, i, tok,
           CASE WHEN regexp_full_match(tok, '[ \t\n\v\f\r]*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)[ \t\n\v\f\r]*')
                THEN TRY_CAST(regexp_extract(tok, '^[ \t\n\v\f\r]*([+-]?)', 1)
                              || coalesce(nullif(regexp_extract(tok, '^[ \t\n\v\f\r]*[+-]?([0-9]*)', 1), ''), '0')
                              AS INTEGER)
           END AS n
    FROM toks
),
decoded AS (
    SELECT source_file, line_no,
           max(n) FILTER (WHERE i = 1) AS "Id",
           max(n) FILTER (WHERE i = 2) AS "PlayerId",
           max(tok) FILTER (WHERE i = 3) AS "PlayerName",
           max(n) FILTER (WHERE i = 4) AS "Player_Fifa_Id",
           max(tok) FILTER (WHERE i = 5) AS "Birthday",
           max(n) FILTER (WHERE i = 6) AS "Height",
           max(n) FILTER (WHERE i = 7) AS "Weight"
    FROM typed
    GROUP BY source_file, line_no
)"""
_PLAYER_TOKENS = _PLAYER_TOKENS_OF.replace("{lines}", "line_no <> 1 AND value <> ''")

PLAYER_BODY_LINES_SQL = """
SELECT source_file, line_no, value FROM player_lines WHERE line_no <> 1 AND value <> ''
"""

PLAYER_LINE_DECODE_SQL = f"""
WITH {_PLAYER_TOKENS}
SELECT source_file, line_no, "Id", "PlayerId", "PlayerName", "Player_Fifa_Id", "Birthday", "Height", "Weight"
FROM decoded
"""

PLAYER_ENRICHMENT_SQL = f"""
WITH {_PLAYER_TOKENS}
SELECT d."Id", d."PlayerId", d."PlayerName", d."Player_Fifa_Id", d."Birthday", d."Height", d."Weight",
       a.id AS attr_id, a.player_fifa_api_id, a.player_api_id, a.date, a.overall_rating, a.potential,
       a.preferred_foot, a.sprint_speed
FROM decoded d JOIN player_attributes a ON d."Player_Fifa_Id" = a.player_fifa_api_id
"""

PLAYER_UNMATCHED_SQL = f"""
WITH {_PLAYER_TOKENS}
SELECT source_file, line_no, "Player_Fifa_Id",
       CASE WHEN "Player_Fifa_Id" IS NULL THEN 'no_key' ELSE 'no_match' END AS reason
FROM decoded d
WHERE "Player_Fifa_Id" IS NULL
   OR NOT EXISTS (SELECT 1 FROM player_attributes a WHERE a.player_fifa_api_id = d."Player_Fifa_Id")
"""

_BIRTHDAY_US = r"""
    CASE WHEN regexp_full_match("Birthday", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN epoch_us(try_strptime("Birthday", '%Y-%m-%d %H:%M:%S')) END"""

_WINDOW_START_US = "(us - ((us % 2592000000000) + 2592000000000) % 2592000000000)"

PLAYER_WINDOW_ASSIGN_SQL = f"""
WITH {_PLAYER_TOKENS},
timed AS (SELECT source_file, line_no, {_BIRTHDAY_US} AS us FROM decoded)
SELECT source_file, line_no,
       make_timestamp({_WINDOW_START_US}) AS window_start,
       make_timestamp(({_WINDOW_START_US} + 2592000000000)) AS window_end
FROM timed
WHERE us IS NOT NULL
"""

PLAYER_WINDOW_MAX_SQL = f"""
WITH enriched AS ({PLAYER_ENRICHMENT_SQL}),
timed AS (SELECT "Height", {_BIRTHDAY_US} AS us FROM enriched)
SELECT make_timestamp({_WINDOW_START_US}) AS window_start,
       make_timestamp(({_WINDOW_START_US} + 2592000000000)) AS window_end,
       max("Height") AS max_height
FROM timed
WHERE us IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2, 3
"""

PLAYER_WINDOW_MAX_TEXT_SQL = f"""
SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S') AS start, strftime(window_end, '%Y-%m-%d %H:%M:%S') AS "end",
       max_height
FROM ({PLAYER_WINDOW_MAX_SQL})
ORDER BY 1, 2, 3
"""

PLAYER_LINE_REJECTS_SQL = f"""
WITH {_PLAYER_TOKENS_OF.replace("{lines}", "line_no <> 1")},
judged AS (
    SELECT d.source_file, d.line_no, l.value,
           CASE WHEN l.value = '' THEN 'empty'
                WHEN len(string_split(l.value, ',')) <> 7 THEN 'field_count'
                WHEN "Id" IS NULL OR "PlayerId" IS NULL OR "Player_Fifa_Id" IS NULL OR "Height" IS NULL
                     OR "Weight" IS NULL OR coalesce("PlayerName", '') = '' OR coalesce("Birthday", '') = ''
                THEN 'bad_value' END AS reason
    FROM decoded d JOIN player_lines l ON d.source_file = l.source_file AND d.line_no = l.line_no
)
SELECT source_file, line_no, value, reason FROM judged WHERE reason IS NOT NULL
"""

PLAYER_CURRENT_PROFILE_SQL = f"""
WITH players AS (SELECT DISTINCT * EXCLUDE (source_file, line_no) FROM ({PLAYER_LINE_DECODE_SQL})),
ranked AS (
    SELECT *, count(*) OVER w AS assessments, max(overall_rating) OVER w AS best_rating,
           overall_rating - lag(overall_rating) OVER (w ORDER BY "date" NULLS FIRST, id) AS rating_change,
           row_number() OVER (w ORDER BY "date" DESC NULLS LAST, id DESC) AS place
    FROM player_attributes
    WHERE player_fifa_api_id IS NOT NULL
    WINDOW w AS (PARTITION BY player_fifa_api_id)
)
SELECT p.*, coalesce(assessments, 0) AS assessments, r.id AS attr_id, "date", overall_rating, potential, preferred_foot,
       sprint_speed, rating_change, best_rating
FROM players p LEFT JOIN ranked r ON p."Player_Fifa_Id" = r.player_fifa_api_id AND place = 1
"""
