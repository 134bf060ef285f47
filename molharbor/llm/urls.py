"""Allow or block URLs by host and path rules, with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, so a rule covers one interval
of sorted keys. Prefix intervals are always nested or disjoint. A sweep over the sorted interval
endpoints and URLs therefore needs only a stack of the active rules.

One sweep matches each URL to rule hosts, and a second matches it to the rule paths of each of
those hosts. Rules are a distributed table like the URLs: nothing is broadcast or collected, so a
blocklist can be any size. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from molharbor.llm.frames import wrap_rows, unwrap_rows
from molharbor.operators.joins import lookup_join
from molharbor.operators.sizing import checkpoint_and_measure
from molharbor.storage import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_USER_PORT_OR_FINAL_DOT = r"(?s)\A.*@|\.?(:[0-9]*)?\z"


def url_rules(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a small rules table from entries like ``example.org/private/`` or ``example.org``."""
    entries = [(rule, ALLOW) for rule in allow] + [(rule, BLOCK) for rule in block]
    entry_array = F.array(*(F.lit(list(entry)) for entry in entries)).cast(
        "array<array<string>>"
    )
    rule = F.col("entry")[0]
    verdict = F.col("entry")[1]
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(entry_array).alias("entry"))
        .select(
            F.substring_index(rule, "/", 1).alias("host"),
            F.regexp_extract(rule, "(?s)/.*", 0).alias("path"),
            verdict.alias("verdict"),
        )
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the applied ``rule`` and the ``verdict``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased.
    ``bare_hosts`` also strips its user name, port and trailing dot. The path extends up to ``?`` or
    ``#``. A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path
    is a prefix of the URL's. The longest rule takes precedence, then the one with the longer host,
    then ``block``. If none matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. URLs may
    have any length. A rule without a host or verdict is ignored, and one without a path matches
    every path. Each input row yields one output row, including duplicates, and the added columns
    replace input columns of the same names. Empty ``pages`` gives an empty result, and empty
    ``rules`` gives every row the default verdict.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    if bare_hosts:
        host = F.regexp_replace(host, _USER_PORT_OR_FINAL_DOT, "")
    rows = wrap_rows(
        pages,
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    rows = rows.withColumn("place", _host_path_key(_host_key("host"), "path"))

    best_matches = _resolve_rules(
        rows.select("place").distinct(), _canonicalize_rules(rules)
    )
    joined = lookup_join(rows, checkpoint_and_measure(best_matches), "place", "left")
    joined = joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return unwrap_rows(joined, "host", "path", "rule", "verdict")


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Range-join each point's ``item`` to the ``stack`` of prefixes that match its key.

    ``points`` has ``key`` and ``item``; ``prefixes`` has a unique ``key`` and an ``entry``. The
    stack holds the entries from the shortest prefix to the longest. Unmatched points are dropped.
    """
    key = F.col("key").cast("binary")
    # 0xFF never occurs in UTF-8, so this bound sorts after every key with the prefix.
    upper_bound = F.concat(key, F.lit(b"\xff"))
    start_events = prefixes.withColumns({"at": key, "step": F.lit(1)})
    end_events = prefixes.withColumns({"at": upper_bound, "step": F.lit(-1)})
    probe_events = points.select("item", key.alias("at"), F.lit(0).alias("step"))
    events = start_events.union(end_events).unionByName(
        probe_events, allowMissingColumns=True
    )

    # Salt with the item's hash so that a hot key can be split across partitions.
    order = [F.asc("at"), F.desc("step")]
    events = events.repartitionByRange(*order, F.xxhash64("item"))
    events = checkpoint(events.withColumn("stretch", F.spark_partition_id()))

    # Partitions are swept independently, so reopen an interval in each later partition it spans.
    spans = events.where("step != 0").groupBy("key", "entry")
    spans = spans.agg(F.min("stretch").alias("first"), F.max("stretch").alias("last"))
    reopen_events = spans.where("last > first").select(
        "entry",
        key.alias("at"),
        F.lit(1).alias("step"),
        F.explode(F.sequence(F.col("first") + 1, "last")).alias("stretch"),
    )
    window = (
        Window.partitionBy("stretch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = F.sum("step").over(window).cast("int")
    events = events.unionByName(reopen_events, allowMissingColumns=True)
    heights = events.where("step != 0").select(height.alias("height"))
    (max_height,) = heights.agg(F.max("height")).first()

    # Each slot of the stack holds the entry that was last pushed at its height.
    push_height = F.when(F.col("step") == 1, F.col("height"))
    slots = [
        F.last(F.when(push_height == slot, F.col("entry")), ignorenulls=True).over(
            window
        )
        for slot in range(1, (max_height or 1) + 1)
    ]
    with_stack = events.withColumn("height", height)
    with_stack = with_stack.withColumn(
        "stack", F.slice(F.array(*slots), 1, F.col("height"))
    )
    return with_stack.where("step = 0 AND height > 0").select("item", "stack")


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce(F.col("path"), F.lit(""))
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    grouped = valid_rules.groupBy(host.alias("host"), path.alias("path"))
    return checkpoint(grouped.agg(F.max("verdict").alias("verdict")))


def _resolve_rules(url_keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matched ``place``."""
    host_key = _host_key("host")
    hosts = rules.select(host_key.alias("key"), host_key.alias("entry")).distinct()
    host_matches = join_matching_prefixes(
        url_keys.selectExpr("place AS key", "place AS item"), hosts
    )

    path = F.substr("item", F.instr("item", "/") + 1)
    points = host_matches.select("item", F.explode("stack").alias("rule_host"))
    points = points.select(_host_path_key("rule_host", path).alias("key"), "item")
    rule = F.concat("host", "path")
    entry = F.struct(F.length(rule), F.length("host"), rule.alias("rule"), "verdict")
    paths = rules.select(
        _host_path_key(host_key, "path").alias("key"), entry.alias("entry")
    )

    matches_by_url = join_matching_prefixes(points, paths).groupBy(
        F.col("item").alias("place")
    )
    best_matches = matches_by_url.agg(F.max(F.element_at("stack", -1)).alias("best"))
    return best_matches.select("place", "best.rule", "best.verdict")


def _host_key(host: Column | str) -> Column:
    """``org.example.www.`` for ``www.example.org``. The last dot keeps ``examples.org`` apart."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _host_path_key(host_key: Column | str, path: Column | str) -> Column:
    return F.concat(host_key, F.lit("/"), path)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
