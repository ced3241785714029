"""Raw post records from news feeds: ``(record_id, feed, payload)``.

``payload`` should be one JSON object with ``text`` and a share count under
``retweets`` or ``retweet_count``.  Parsing goes through Spark's VARIANT
type, so the JSON type of every member can be checked without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.checked import Checked

POST_SCHEMA = "seq bigint, author string, text string, retweets int"
#: A number in decimal notation, as text.
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def share_count(doc: Column) -> Column:
    """The share count as a DOUBLE: ``retweets`` if present (even if null),
    else ``retweet_count``; a JSON number or a string holding one."""
    raw = F.coalesce(
        F.variant_get(doc, "$.retweets", "variant"), F.variant_get(doc, "$.retweet_count", "variant")
    )
    return F.regexp_extract(F.try_variant_get(raw, "$", "string"), DECIMAL, 0).try_cast("double")


def parse_feed_posts(raw: DataFrame) -> Checked:
    """Valid posts ``(seq, author, text, retweets)`` and a quarantine.

    A record is valid when the payload parses as a JSON object whose ``text``
    is a string and whose count is present, not null and numeric; the count is
    truncated toward zero.  ``author`` is the feed name and ``seq`` the record
    id, which gives arrival order.
    """
    # A filter parses the payload again for each mention of it, so the values below mention it as seldom as they can.
    # The parser stops after the first value, so an end mark shows whether anything follows the object.
    marked = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(',"#end"]')))
    ends = (F.try_variant_get(marked, "$[1]", "string") == "#end") & F.try_variant_get(marked, "$[2]", "variant").isNull()
    has_text = F.schema_of_variant(F.try_variant_get(marked, "$[0].text", "variant")) == "STRING"
    staged = raw.select(
        "record_id",
        "feed",
        "payload",
        F.coalesce(ends, F.lit(False)).alias("_parsed"),
        F.coalesce(has_text, F.lit(False)).alias("_has_text"),
        F.try_variant_get(marked, "$[0].text", "string").alias("text"),
        share_count(F.try_variant_get(marked, "$[0]", "variant")).try_cast("int").alias("retweets"),
    )
    staged = staged.withColumn("_ok", F.col("_parsed") & F.col("_has_text") & F.col("retweets").isNotNull())
    valid = staged.where("_ok").select(
        F.col("record_id").alias("seq"), F.col("feed").alias("author"), "text", "retweets"
    )
    rejected = staged.where(~F.col("_ok")).select(
        "record_id",
        "feed",
        "payload",
        F.when(~F.col("_parsed"), "not one JSON value")
        .when(~F.col("_has_text"), "text missing or not a string")
        .otherwise("share count missing, null or not numeric")
        .alias("reason"),
    )
    return Checked(valid, rejected)
