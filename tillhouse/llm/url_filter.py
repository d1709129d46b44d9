"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing a host's labels gives it a common prefix with all its subdomains, and keys with a common
prefix form a contiguous range in sort order. Neither the URL table nor the rule table needs to be small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import ascii_lower, text_or_empty
from tillhouse.operators.frames import stack
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_running_aggregates

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LEVELS_PER_WORD = 60


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Apply `rules` to `pages` (page_id, url), returning page_id, host, path, the matched `rule` and its `verdict`.

    A rule (host, path, verdict) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest matching rule takes precedence; ties go to the longer host, then to a block.
    If no rule matches, `rule` is null and the verdict is `default`. No Python runs on the executors.

    A URL that is null or has no `://` gets an empty host and path. Every row is evaluated, including
    duplicates and rows with a null id, and other columns are ignored. A rule without a path covers
    the whole host; one without a host or a valid verdict is ignored. Either table may be empty.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("host", ascii_lower(F.col("host")))
    rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _reverse_host(ascii_lower(F.col("host"))).alias("site"),
        text_or_empty("path").alias("path"),
        "verdict",
    )

    # Subdomain labels come between a reversed host and its path, so match hosts in one pass and paths in a second.
    hosts = (
        urls.select("host").distinct().withColumn("key", _reverse_host(F.col("host")))
    )
    host_matches = _match_prefixes(
        hosts, rules.select(F.col("site").alias("key"), F.lit("").alias("tag"))
    )
    host_matches = host_matches.select("host", F.explode("stack.prefix").alias("site"))
    candidates = lookup_join(
        urls.select("host", "path"), host_matches, "host"
    ).distinct()
    path_key = F.concat_ws("/", "site", "path").alias("key")
    path_matches = _match_prefixes(
        candidates.select("*", path_key),
        rules.select(path_key, F.col("verdict").alias("tag")),
    )

    longest_matches = path_matches.filter(F.size("stack") > 0).withColumn(
        "top", F.element_at("stack", -1)
    )
    rule_host = F.right(F.col("host"), F.length("site") - 1)
    rule = F.concat(rule_host, F.substr(F.col("top.prefix"), F.length("site") + 2))
    precedence = F.struct(
        F.length(rule),
        F.length("site"),
        F.col("top.tag").alias("verdict"),
        rule.alias("rule"),
    )
    best_matches = longest_matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    return lookup_join(urls, best_matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _reverse_host(host: Column) -> Column:
    """Convert `www.example.org` to `org.example.www.`; the trailing dot stops `example` from matching `examples`."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add to `probes` a `stack` array (prefix, tag) of the `prefixes` (key, tag) matching each key, shortest first.

    This is a sweep line over the probes and the endpoints of each prefix's range, in key order. A prefix
    is pushed at the start of its range and popped at the end. Active ranges are nested, so the stack
    holds at most one prefix per (length, tag) level and is stored as a bitmask with one bit per level.
    The bitmask can then be computed as a running sum, which carries across range partitions.
    """
    prefixes = prefixes.distinct().withColumn("length", F.length("key"))
    # Safe to collect: the longest rule bounds the number of levels, regardless of the number of rules.
    levels = sorted(prefixes.select("length", "tag").distinct().collect()) or [(0, "")]
    mask_cols = [f"word_{i}" for i in range((len(levels) - 1) // _LEVELS_PER_WORD + 1)]
    all_levels = F.array(
        *(
            F.struct(F.lit(length).alias("length"), F.lit(tag).alias("tag"))
            for length, tag in levels
        )
    )

    def word_index(level: Column) -> Column:
        return F.floor(level / _LEVELS_PER_WORD).cast("int")

    # Byte 0xFF never occurs in valid UTF-8, so a prefix followed by it sorts after all keys with that prefix.
    key_bytes = F.col("key").cast("binary")
    endpoints = F.create_map(
        F.lit(1), key_bytes, F.lit(-1), F.concat(key_bytes, F.lit(b"\xff"))
    )
    level = (F.array_position(all_levels, F.struct("length", "tag")) - 1).cast("int")
    range_events = prefixes.select(
        level.alias("level"), F.explode(endpoints).alias("push", "at")
    )
    bit_delta = F.call_function(
        "shiftleft", F.col("push").cast("bigint"), F.col("level") % _LEVELS_PER_WORD
    )
    mask_deltas = {
        name: F.when(word_index(F.col("level")) == i, bit_delta)
        for i, name in enumerate(mask_cols)
    }

    events = stack(probes.withColumn("at", key_bytes), range_events)
    running_masks = with_running_aggregates(
        events, [], ["at", F.asc_nulls_last("push"), *probes.columns], sums=mask_deltas
    )
    open_levels = F.filter(
        all_levels,
        lambda _, i: F.getbit(
            F.get(F.array(*mask_cols), word_index(i)), i % _LEVELS_PER_WORD
        )
        == 1,
    )
    matches = F.transform(
        open_levels,
        lambda x: F.struct(
            F.left(F.col("key"), x["length"]).alias("prefix"), x["tag"].alias("tag")
        ),
    )
    return running_masks.filter("push IS NULL").select(
        *probes.columns, matches.alias("stack")
    )
