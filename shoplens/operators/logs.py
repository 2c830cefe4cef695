"""App-log intake: validate, stamp and route lines, and type launches and actions.

A log line is valid when its body is a JSON object and its ``mid`` (device) is
a non-empty JSON string. Valid lines whose ``type`` is exactly "startup" are
launches; every other valid line is an action ("event"), also when the type is
missing or spelled differently. Lines with equal ``line_id`` are redeliveries
of one line and count once; ``ts`` is always the collector's ``recv_ms``.

Bodies are parsed once, straight to the wanted fields, projected to the typed fields, and only then
deduplicated, so the shuffle carries the narrow typed rows and not the raw
bodies (which may hold kilobytes of trace text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import clock, jsonbody

LAUNCH = "startup"
ACTION = "event"

LAUNCH_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
ACTION_FIELDS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]

LAUNCH_COLUMNS = ["line_id", "mid", "uid", "appid", "area", "os", "ch", "type", "vs",
                  "ts", "log_date", "log_hour"]
ACTION_COLUMNS = ["line_id", "mid", "uid", "appid", "area", "os", "type", "evid", "pgid",
                  "npgid", "itemid", "ts", "log_date", "log_hour"]

BAD_JSON = "bad_json"
MISSING_MID = "missing_mid"


BODY_FIELDS = sorted(set(LAUNCH_FIELDS + ACTION_FIELDS) - {"mid"})


def _evaluated_once(lines: DataFrame, *cols: Column) -> DataFrame:
    """Append ``cols`` through a one-row ``inline`` generator.

    Spark pushes filters below projections by inlining their expressions, which
    would parse every body once per predicate. Filters on generated columns
    cannot move below the generator, so the body is parsed exactly once.
    """
    return lines.select("*", F.inline(F.array(F.struct(*cols))))


def with_value(lines: DataFrame) -> DataFrame:
    """Add ``_v``, the body as VARIANT (NULL when it is not one valid JSON value).

    Spark does not share repeated expressions inside a generator, so each step that a
    later one reads more than once has a generator of its own.
    """
    framed = _evaluated_once(lines, jsonbody.framed(F.col("body")).alias("_frame"))
    return _evaluated_once(framed, jsonbody.framed_value(F.col("_frame"), F.col("body")).alias("_v")).drop("_frame")


def with_parsed_body(lines: DataFrame, more_fields: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_f`` (the body's fields, read in one pass), ``is_object`` and ``has_mid``.

    ``mid`` stays a VARIANT so that its JSON type can be checked.
    """
    body, mid = F.col("body"), F.col("_f.mid")
    framed = _evaluated_once(lines, jsonbody.framed_fields(body, [*BODY_FIELDS, *more_fields], ["mid"]).alias("_frame"))
    parsed = _evaluated_once(framed, jsonbody.fields_object(F.col("_frame"), body).alias("_f")).drop("_frame")
    has_mid = (F.coalesce(F.schema_of_variant(mid) == F.lit("STRING"), F.lit(False))
               & F.coalesce(F.try_variant_get(mid, "$", "string") != F.lit(""), F.lit(False)))
    return _evaluated_once(parsed, F.col("_f").isNotNull().alias("is_object"), has_mid.alias("has_mid"))


def _field(name: str) -> Column:
    if name == "mid":
        return F.try_variant_get(F.col("_f.mid"), "$", "string")
    return F.col(f"_f.{name}")


def _is_launch() -> Column:
    return F.coalesce(F.col("_f.type") == F.lit(LAUNCH), F.lit(False))


def _typed(lines: DataFrame, fields: list[str], columns: list[str], launches: bool,
           tz: str, dedupe: bool, carry: tuple[str, ...] = ()) -> DataFrame:
    parsed = with_parsed_body(lines).where(F.col("has_mid"))
    kind = _is_launch() if launches else ~_is_launch()
    ts = F.col("recv_ms")
    out = parsed.where(kind).select(
        F.col("line_id"),
        *[_field(name).alias(name) for name in fields],
        ts.alias("ts"),
        clock.day_of(ts, tz).alias("log_date"),
        clock.hour_of(ts, tz).alias("log_hour"),
        *carry,
    ).select(*columns, *carry)
    return out.dropDuplicates(["line_id"]) if dedupe else out


def launch_records(lines: DataFrame, tz: str = "UTC", dedupe: bool = True,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed launch records, one per line_id.

    ``dedupe=False`` skips the line_id shuffle for consumers that are
    insensitive to redelivered copies (minimum per device-day, distinct counts).
    ``carry`` names input columns passed through (e.g. a watermarked event time).
    """
    return _typed(lines, LAUNCH_FIELDS, LAUNCH_COLUMNS, True, tz, dedupe, carry)


def event_records(lines: DataFrame, tz: str = "UTC", dedupe: bool = True,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed action records (every valid line that is not a launch), one per line_id."""
    return _typed(lines, ACTION_FIELDS, ACTION_COLUMNS, False, tz, dedupe, carry)


def account_steps(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Day, account, whether it is a launch, and action of every valid line, from one parse."""
    return with_parsed_body(lines).where("has_mid").select(
        clock.day_of(F.col("recv_ms"), tz).alias("log_date"), _field("uid").alias("uid"),
        _is_launch().alias("launched"), _field("evid").alias("evid"))


def device_steps(lines: DataFrame) -> DataFrame:
    """Launches and actions in one table, from one parse: what tells a device's way through the app."""
    return with_parsed_body(lines).where("has_mid").select(
        "line_id", _field("mid").alias("mid"), F.col("recv_ms").alias("ts"), _is_launch().alias("launched"),
        _field("ch").alias("ch"), _field("pgid").alias("pgid"), _field("npgid").alias("npgid"),
    ).dropDuplicates(["line_id"])


def stamped_records(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Launches and actions in one table, from one parse of bodies that carry their receive time.

    ``launched`` tells them apart. Redelivered copies stay.
    """
    ts = F.col("_f.ts").cast("bigint")
    return with_parsed_body(lines, ("ts",)).where("has_mid").select(
        "line_id", *[_field(name).alias(name) for name in dict.fromkeys(LAUNCH_FIELDS + ACTION_FIELDS)],
        ts.alias("ts"), clock.day_of(ts, tz).alias("log_date"), clock.hour_of(ts, tz).alias("log_hour"),
        _is_launch().alias("launched"))


def log_rejects(lines: DataFrame) -> DataFrame:
    """Lines that feed neither launches nor actions, with the reason."""
    parsed = with_parsed_body(lines).where(~F.col("has_mid"))
    reason = F.when(~F.col("is_object"), F.lit(BAD_JSON)).otherwise(F.lit(MISSING_MID))
    return (parsed.select("line_id", reason.alias("reason"), "body", "arrival_ts")
            .dropDuplicates(["line_id"]))


def stamp_and_route(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Collector step: stamp each JSON-object line with its receive time and pick its topic.

    ``value`` is the body with ``ts`` set to ``recv_ms`` (a JSON number); ``topic``
    is "startup" when the type is exactly "startup", else "event". ``mid`` is not
    checked here. Lines that are not JSON objects are left to :func:`quarantine`.
    """
    parsed = with_value(lines).where(jsonbody.is_object_text(F.col("body"), F.col("_v")))
    is_launch = F.coalesce(jsonbody.text_field(F.col("_v"), "type") == F.lit(LAUNCH), F.lit(False))
    out = parsed.select(
        "line_id",
        F.when(is_launch, F.lit(LAUNCH)).otherwise(F.lit(ACTION)).alias("topic"),
        jsonbody.stamped(F.col("_v"), F.col("recv_ms")).alias("value"),
        F.col("recv_ms").alias("ts"),
        clock.day_of(F.col("recv_ms")).alias("log_date"),
    )
    return out.dropDuplicates(["line_id"]) if dedupe else out


def quarantine(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Lines whose body is not a JSON object, kept raw with reason 'bad_json'."""
    parsed = with_value(lines).where(~jsonbody.is_object_text(F.col("body"), F.col("_v")))
    out = parsed.select("line_id", F.lit(BAD_JSON).alias("reason"), "body", "arrival_ts")
    return out.dropDuplicates(["line_id"]) if dedupe else out
