"""Fetch metadata of trip-update messages, read from their headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.timeconv import NETWORK_TZ, local_date

DEFAULT_AS_OF = "2026-10-12T00:00:00Z"
SOURCE_TAG = "kafka_stream"


def header_text(headers: Column, name: str) -> Column:
    """UTF-8 text of header ``name``: the last one of that name wins; empty or null is absent."""
    same = F.filter(F.coalesce(headers, F.array().cast("array<struct<key:string,value:binary>>")), lambda h: h["key"] == name)
    last = F.get(same, F.size(same) - 1)["value"]
    text = F.decode(last, "UTF-8")
    return F.when(F.length(text) > 0, text)


def metadata_columns(as_of: str = DEFAULT_AS_OF, tz: str = NETWORK_TZ) -> dict[str, Column]:
    """Metadata expressions over a message row's ``headers``."""
    chosen = F.coalesce(header_text(F.col("headers"), "fetched_at"), header_text(F.col("headers"), "fetch_time_adelaide"))
    as_of_ts = F.to_timestamp(F.lit(as_of))
    fetched_at = F.when(chosen.isNotNull(), F.to_timestamp(chosen)).otherwise(as_of_ts)
    fetched_date = F.when(chosen.isNotNull(), F.to_date(F.substring(chosen, 1, 10))).otherwise(local_date(as_of_ts, tz))
    feed_secs = header_text(F.col("headers"), "feed_timestamp").try_cast("double")
    return {
        "fetched_at": fetched_at,
        "fetched_date": fetched_date,
        "ingested_at": fetched_at,
        "ingested_date": fetched_date,
        "feed_timestamp": F.when(feed_secs != 0, F.timestamp_seconds(feed_secs)),
        "source_gcs_uri": F.lit(SOURCE_TAG),
    }


def message_metadata(messages: DataFrame, as_of: str = DEFAULT_AS_OF, tz: str = NETWORK_TZ) -> DataFrame:
    """Fetch time and date (the header text's own local date), feed time, legacy aliases."""
    m = metadata_columns(as_of, tz)
    names = ["fetched_at", "fetched_date", "ingested_at", "ingested_date", "feed_timestamp", "source_gcs_uri"]
    return messages.select("topic", "partition", "offset", *[m[n].alias(n) for n in names])
