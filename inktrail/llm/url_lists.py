"""Filter captures against the blocklists and allowlists in effect at fetch time.

A domain that was a spam farm for one year may be a museum's site before and after. Dated list
entries become validity intervals, and an as-of join finds the intervals active at each fetch time.
All steps are linear: each window partition holds one day of a rule or one row per day, and joins
are salted, so hot hosts and frequently edited entries don't cause skew. Only DataFrame functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inktrail.functions.names import unique_column_name
from inktrail.operators.selective import selective_join, exclude_by_keys
from inktrail.operators.skew import salted_join
from inktrail.scratch import materialize, materialize_scope_result, scratch_scope, stage

_SECONDS_PER_DAY = 86_400
_MAX_VALID_TO = 2**63 - 1
# An optional scheme and user, the host, an optional port, and the path without query or fragment.
_URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/:?#\s]*)[^/?#]*([^?#\s]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to [``valid_from``, ``valid_to``) intervals per ``rule``, in epoch seconds.

    An entry has a ``list_name``, a case-insensitive ``pattern`` (a domain including its subdomains,
    optionally followed by whole path segments), an ``action`` (block, allow or remove), a
    ``dated_at`` timestamp and a nullable ``expires_at``. It is valid until it expires or is
    superseded by the next entry for the same list and pattern. Ties within one second are resolved
    by action (remove, then block, then allow), then by latest expiry. Entries without a pattern, a
    date or a known action are ignored, duplicates count once, and a null list name is treated as a
    list of its own.
    """
    labels, segments = _split_url(F.col("pattern"))
    rule = F.struct(_pattern(labels, segments).alias("pattern"), "list_name").alias(
        "rule"
    )
    expiry = F.coalesce(_second("expires_at"), F.lit(_MAX_VALID_TO)).alias("expiry")
    changes = materialize(
        entries.filter(
            F.col("action").isin("block", "allow", "remove") & (F.size(labels) > 0)
        )
        .groupBy(rule, _second("dated_at").alias("valid_from"))
        .agg(F.max(F.struct("action", expiry)).alias("said"))
        .filter("valid_from IS NOT NULL")
    )
    # Negate the timestamps so that looking up the previous event finds the next change.
    negated = changes.selectExpr("*", "-valid_from AS second", "-valid_from AS event")
    with_next = _with_latest_event(negated, same_second=False).filter(
        "said.action <> 'remove'"
    )
    valid_to = F.least("said.expiry", -F.col("latest")).alias("valid_to")
    return with_next.select("rule", "said.action", "valid_from", valid_to)


def flag_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Flag whether each row's ``url`` was blocked at ``fetched_at``; see ``validity_intervals``.

    Adds or overwrites ``blocked`` and the deciding entry's ``list_name``, ``pattern``,
    ``valid_from`` and ``valid_to`` (null if open-ended). Precedence is longest domain, then longest
    path, then block over allow, then the list name that sorts last. A capture with no URL, fetch
    time or matching entry isn't blocked. Duplicate rows are preserved and each is flagged.
    """
    key = unique_column_name("_capture", captures)
    verdict_col = unique_column_name("_verdict", captures)
    verdict = F.col(verdict_col)
    new_columns = {
        "blocked": F.coalesce(verdict["blocks"], F.lit(False)),
        "list_name": verdict["list_name"],
        "pattern": verdict["pattern"],
        "valid_from": F.timestamp_seconds(verdict["valid_from"]),
        "valid_to": F.timestamp_seconds(
            F.nullif(verdict["valid_to"], F.lit(_MAX_VALID_TO))
        ),
    }
    verdicts = _match_deciding_intervals(captures, entries).toDF(key, verdict_col)
    joined = salted_join(captures.withColumn(key, _capture()), verdicts, [key], "left")
    return joined.withColumns(new_columns).drop(key, verdict_col)


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the captures that ``flag_blocked`` would mark as blocked, preserving all columns."""
    key = unique_column_name("_capture", captures)
    blocked = (
        _match_deciding_intervals(captures, entries)
        .filter("verdict.blocks")
        .withColumnRenamed("capture", key)
    )
    return exclude_by_keys(captures.withColumn(key, _capture()), blocked, key).drop(key)


def _capture() -> Column:
    return F.struct("url", _second("fetched_at").alias("second")).alias("capture")


@scratch_scope()
def _match_deciding_intervals(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the highest-precedence interval for each distinct ``capture`` that has a match."""
    captures = captures.select(_capture())
    labels, segments = _split_url(F.col("rule.pattern"))
    max_depths = {"labels": F.max(F.size(labels)), "segments": F.max(F.size(segments))}
    intervals = stage(validity_intervals(entries), **max_depths)
    rules = intervals.rows.select("rule.pattern", "rule").distinct()
    candidates = _covering_patterns(
        captures, **{key: n or 1 for key, n in intervals.figures.items()}
    )
    probes = selective_join(candidates, rules, ["pattern"])
    probes = materialize(probes.select("capture", "rule", "capture.second"))

    event = F.struct("valid_from", "valid_to", "action").alias("event")
    starts = intervals.rows.select("rule", F.col("valid_from").alias("second"), event)
    timeline = starts.unionByName(probes.drop("capture"), allowMissingColumns=True)
    timeline = materialize(
        timeline.groupBy("rule", "second").agg(F.max("event").alias("event"))
    )
    active = _with_latest_event(timeline, same_second=True).filter(
        "second < latest.valid_to"
    )

    precedence = F.struct(
        F.size(labels).alias("labels"),
        F.size(segments).alias("segments"),
        F.expr("latest.action = 'block' AS blocks"),
        *("rule.list_name", "rule.pattern", "latest.valid_from", "latest.valid_to"),
    )
    matched = salted_join(probes, active.drop("event"), ["rule", "second"])
    return materialize_scope_result(
        matched.groupBy("capture").agg(F.max(precedence).alias("verdict"))
    )


def _with_latest_event(df: DataFrame, same_second: bool) -> DataFrame:
    """Add ``latest``, the running maximum of ``event`` per rule.

    Expects one row per ``rule`` and ``second``. A window over the rule's daily aggregates carries
    the maximum from previous days into each day.
    """
    with_day = df.withColumn("day", F.floor(F.col("second") / _SECONDS_PER_DAY))
    start = Window.unboundedPreceding
    prior_days = Window.partitionBy("rule").orderBy("day").rowsBetween(start, -1)
    daily_max = with_day.groupBy("rule", "day").agg(F.max("event").alias("event"))
    prior_max = daily_max.select(
        "rule", "day", F.max("event").over(prior_days).alias("carried")
    )
    intraday = (
        Window.partitionBy("rule", "day")
        .orderBy("second")
        .rowsBetween(start, same_second - 1)
    )
    latest = F.greatest("carried", F.max("event").over(intraday))
    return (
        with_day.join(prior_max, ["rule", "day"])
        .withColumn("latest", latest)
        .drop("day", "carried")
    )


def _covering_patterns(captures: DataFrame, labels: int, segments: int) -> DataFrame:
    """Generate every ``pattern`` that could match a capture, up to the given maximum depths."""
    host, path = _split_url(F.col("capture.url"))
    parsed = captures.filter("capture.second IS NOT NULL").withColumns(
        {"host": host, "path": path}
    )
    depths = parsed.selectExpr(
        "*", f"explode(sequence(0, least(size(host), {labels}))) AS labels"
    )
    depths = depths.filter("labels BETWEEN 1 AND size(host)")
    depths = depths.selectExpr(
        "*", f"explode(sequence(0, least(size(path), {segments}))) segments"
    )
    pattern = _pattern(
        F.expr("slice(host, -labels, labels)"), F.expr("slice(path, 1, segments)")
    )
    return depths.select("capture", pattern.alias("pattern"))


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments."""
    host, path = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in (1, 2)
    )
    labels = F.regexp_extract_all(host, F.lit("[^.*]+"), 0)
    return labels, F.regexp_extract_all(path, F.lit("[^/]+"), 0)


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _second(time_col: str) -> Column:
    return F.unix_seconds(F.col(time_col).cast("timestamp"))
