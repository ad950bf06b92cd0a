"""Resolution of not-modified revisits in web archives.

A capture answered with "304 Not Modified" has no body. Its page is that of the latest
earlier full response for the same canonical URL, found by an as-of join. The response
counts only if its validator still fits: the entity tag where both have one, else the
last-modified date where both have one. The revisit's headers then update the stored ones, but
only those that a not-modified answer may change.

The join carries ids and times, no bodies or headers: within each URL and hour it is a
running maximum, and a small row per URL and hour carries the latest response on. So a URL
with a third of all captures is spread over its hours. Headers are joined by record id
afterwards; bodies are never copied, ``response_id`` names the record that has them.

Times order captures; of captures at the same time, responses come before revisits and
smaller ids first. Only statuses 200 and 304 count. A revisit without an earlier response, with a null URL or without a
time stays unresolved. Null headers count as none; header names are compared in lower case.
Rows that repeat a record id are copies of one capture, which counts once. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.sequence import running_max

#: Headers that a not-modified answer may update.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case; no fragment, default port or lone closing slash."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    start = F.lower(F.regexp_extract(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0))
    rest = F.substring(plain, F.length(start) + 1, F.length(plain))
    host = F.regexp_replace(start, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    return F.concat(host, F.when(rest == "/", "").otherwise(rest))


def _lower_names(headers: Column) -> Column:
    pairs = F.transform(
        F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))
    )
    names = F.array_distinct(F.transform(pairs, lambda e: e["key"]))
    first = F.transform(
        names, lambda n: F.struct(n, F.element_at(F.filter(pairs, lambda e: e["key"] == n), 1)["value"])
    )
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def resolve(captures: DataFrame) -> DataFrame:
    """One row per revisit: its response, how that was validated, and the merged headers.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status`` and ``headers``.
    ``validated_by`` is ``etag``, ``last-modified`` or ``time`` for resolved revisits, else
    ``changed`` (the validator differs) or ``missing`` (no earlier response).
    """
    records = captures.where("status in (200, 304)").dropDuplicates(["record_id"]).select(
        F.col("record_id").cast("bigint").alias("record_id"),
        canonical_url(F.col("url")).alias("url"),
        "captured_at",
        (F.col("status") == 304).alias("revisit"),
        _lower_names(F.col("headers")).alias("headers"),
    )
    narrow = records.where("url is not null and captured_at is not null").select(
        "record_id",
        "url",
        "captured_at",
        "revisit",
        F.date_trunc("hour", "captured_at").alias("hour"),
        F.when(~F.col("revisit"), F.struct("captured_at", "record_id")).alias("response"),
    )
    placed = running_max(
        narrow, ["url"], ["captured_at", "revisit", "record_id"], "hour", "response", "latest", exclusive=True
    )
    found = placed.where("revisit").select("record_id", F.col("latest.record_id").alias("response_id"))
    stored = records.where("not revisit").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored")
    )
    joined = (
        records.where("revisit")
        .select("record_id", "url", "captured_at", F.col("headers").alias("sent"))
        .join(found, "record_id", "left")
        .join(stored, "response_id", "left")
    )

    def validator(name: str) -> tuple[Column, Column]:
        sent, kept = (F.regexp_replace(F.col(m)[name], "^W/", "") for m in ("sent", "stored"))
        return sent.isNotNull() & kept.isNotNull(), sent == kept

    (tagged, same_tag), (dated, same_date) = validator("etag"), validator("last-modified")
    how = (
        F.when(F.col("response_id").isNull(), "missing")
        .when(tagged, F.when(same_tag, "etag").otherwise("changed"))
        .when(dated, F.when(same_date, "last-modified").otherwise("changed"))
        .otherwise("time")
    )
    updates = F.map_filter("sent", lambda name, value: name.isin(*PERMITTED) & value.isNotNull())
    kept = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    resolved = ~F.col("validated_by").isin("missing", "changed")
    return joined.withColumn("validated_by", how).select(
        "record_id",
        "url",
        "captured_at",
        F.when(resolved, F.col("response_id")).alias("response_id"),
        "validated_by",
        F.when(resolved, F.map_concat(kept, updates)).alias("headers"),
    )
