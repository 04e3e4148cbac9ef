"""Feed-status messages: parse polls into typed rows, and publish poll outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.timeconv import NETWORK_TZ
from transitlens.sources.schemas import POLL_STATUS_SCHEMA
from transitlens.streaming.flatten import ACCEPTED, REJECTED

STATUS_JSON = (
    "feed_name string, polled_at string, feed_timestamp double, entity_count bigint, "
    "http_success boolean, error_message string"
)
REQUIRED_KEYS = ["feed_name", "polled_at", "entity_count", "http_success"]
# An ISO-8601 calendar date and time: year, month, day; hour, minute, second and fraction; offset from UTC.
# Separators may be left out, and so may all parts after the hour.
ISO_TIME = (r"\A(\d{4})-?(\d{2})-?(\d{2})[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
            r"(?:([Zz])|([+-]\d{2})(?::?(\d{2})(?::?(\d{2}))?)?)\z")
OFFSET_PATTERN = r"[T ].*([Zz]|[+-][0-9:]+)\z"


def iso_time(text):
    """An ISO-8601 time with an offset in its longest form; null for any other text."""
    parts = F.split(F.regexp_replace(text, ISO_TIME, "$1-$2-$3T$4,$5,$6,$7,$8$9,$10,$11"), ",")

    def longest(p):
        two = lambda i: F.rpad(p[i], 2, "0")
        offset = F.rpad(F.translate(p[4], "Zz", "++"), 3, "0")
        return F.concat(p[0], F.lit(":"), two(1), F.lit(":"), two(2), F.lit("."), F.rpad(p[3], 6, "0"), offset, F.lit(":"), two(5), F.lit(":"), two(6))

    return F.transform(F.array(parts), lambda p: F.when(F.size(p) == 7, longest(p)))[0]


def poll_outcomes(messages: DataFrame) -> DataFrame:
    """One row per message: its poll, or its text and the reason for rejecting it.

    Rejected: not a JSON object, a required key missing or null, or a poll time
    without a UTC offset.
    """
    raw = F.col("value").cast("string")
    text = F.when(F.is_valid_utf8(raw), raw)
    keys = F.json_object_keys(text)
    p = messages.select("topic", "partition", "offset", F.make_valid_utf8(raw).alias("_text"), keys.alias("_keys"), F.from_json(text, STATUS_JSON).alias("j"))
    p = p.withColumn("_iso", iso_time(F.col("j.polled_at")))
    polled_at = F.try_to_timestamp("_iso")
    reason = (
        F.when(F.col("_keys").isNull(), "not a JSON object")
        .when(
            ~F.forall(F.array(*[F.lit(k) for k in REQUIRED_KEYS]), lambda k: F.array_contains(F.col("_keys"), k)),
            "missing required key",
        )
        .when(
            F.col("j.feed_name").isNull() | F.col("j.polled_at").isNull() | F.col("j.entity_count").isNull() | F.col("j.http_success").isNull(),
            "null or mistyped required value",
        )
        .when(~F.col("j.polled_at").rlike(OFFSET_PATTERN), "poll time without UTC offset")
        .when(polled_at.isNull(), "unreadable poll time")
    )
    poll = F.struct(
        F.to_date(F.substring("_iso", 1, 10)).alias("polled_date"),
        polled_at.alias("polled_at"),
        F.col("j.feed_name").alias("feed_name"),
        # Half a microsecond makes up for what a double lacks of the time written.
        F.when(F.col("j.feed_timestamp") != 0, F.timestamp_seconds(F.col("j.feed_timestamp") + F.signum("j.feed_timestamp") * 5e-7))
        .alias("feed_timestamp"),
        F.col("j.entity_count").alias("entity_count"),
        F.col("j.http_success").alias("http_success"),
        F.col("j.error_message").alias("error_message"),
    )
    good = F.col("reason").isNull()
    return p.withColumn("reason", reason).select(
        F.when(good, poll).alias("poll"), "topic", "partition", "offset", F.when(~good, F.col("_text")).alias("value_text"), "reason",
        F.when(good, ACCEPTED).otherwise(REJECTED).alias("outcome"),
    ).select("poll.*", "topic", "partition", "offset", "value_text", "reason", "outcome")


def parse_poll_status(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted poll rows, rejects) of a message table."""
    outcomes = poll_outcomes(messages)
    return (outcomes.where(F.col("outcome") == ACCEPTED).select(*POLL_STATUS_SCHEMA.names),
            outcomes.where(F.col("outcome") == REJECTED).select("topic", "partition", "offset", "value_text", "reason"))


def _offset_minutes(instant, tz: str):
    return ((F.unix_micros(F.from_utc_timestamp(instant, tz)) - F.unix_micros(instant)) / 60_000_000).cast("int")


def _iso(instant, offset_min):
    """ISO-8601 time at an offset from UTC; a fraction of a second is written if there is one."""
    local = F.timestamp_micros(F.unix_micros(instant) + offset_min.cast("long") * 60_000_000)
    sign = F.when(offset_min < 0, "-").otherwise("+")
    hh = F.lpad((F.abs(offset_min) / 60).cast("int").cast("string"), 2, "0")
    mm = F.lpad(F.pmod(F.abs(offset_min), F.lit(60)).cast("string"), 2, "0")
    clock = F.timestamp_add("MICROSECOND", F.unix_micros(local), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    fraction = F.when(F.unix_micros(instant) % 1_000_000 == 0, "").otherwise(F.date_format(clock, ".SSSSSS"))
    return F.concat(F.date_format(clock, "yyyy-MM-dd'T'HH:mm:ss"), fraction, sign, hh, F.lit(":"), mm)


def iso_local(instant, tz: str = NETWORK_TZ):
    """ISO-8601 local time in ``tz`` with its UTC offset, e.g. 2026-09-30T02:00:00+09:30."""
    return _iso(instant, _offset_minutes(instant, tz))


def iso_on_date(instant, date, tz: str = NETWORK_TZ):
    """``iso_local``, or at the offset that puts the instant on ``date`` where ``tz`` doesn't."""
    offsets = F.array(_offset_minutes(instant, tz), F.lit(0), F.lit(-12 * 60), F.lit(14 * 60))
    on_date = F.filter(offsets, lambda o: F.substring(_iso(instant, o), 1, 10) == date.cast("string"))
    return _iso(instant, F.coalesce(F.try_element_at(on_date, F.lit(1)), offsets[0]))


def poll_status_messages(polls: DataFrame, tz: str = NETWORK_TZ) -> DataFrame:
    """One keyed JSON message per poll; null fields are written as JSON null, never omitted."""
    micros = F.unix_micros("feed_timestamp")

    def body(feed_seconds):
        return F.to_json(F.struct(
            F.col("feed_name"),
            iso_on_date(F.col("polled_at"), F.col("polled_date"), tz).alias("polled_at"),
            feed_seconds.alias("feed_timestamp"),
            F.col("entity_count"),
            F.col("http_success"),
            F.col("error_message"),
        ), {"ignoreNullFields": "false"})

    exact = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    text = F.when(micros % 1_000_000 != 0, body(exact)).otherwise(body(F.unix_seconds("feed_timestamp")))
    return polls.select(F.encode(F.col("feed_name"), "UTF-8").alias("key"), F.encode(text, "UTF-8").alias("value"))
