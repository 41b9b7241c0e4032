"""Allow and block rules for web addresses, found by hashed host-suffix and path-prefix expressions.

Each address is expanded into the host and path pairs that a rule for it could name: the host and the domains above it, each with the
path's leading parts. Expressions and rules meet in an equi-join on the first 32 bits of their SHA-256 digests; the full digests
then tell true matches from chance ones, and of the rules that fit an address the longest decides.

The host is what follows the first `://` up to `/`, `?`, `#` or the end, with A to Z in lower case; the path goes on from there up to `?`, `#` or the end.
Null addresses and those without `://` have an empty host and path. A rule fits its host and all its subdomains if the address's path starts
with the rule's. Of rules of equal length the one with the longer host decides, then a block before an allow. Null parts of a rule
count as empty, rules without a verdict are left out, and repeated rows are judged each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX = 8  # hexadecimal digits of a digest that the join compares
BROADCAST_BYTES = 64 << 20
HOT_SHARE = 1000  # a prefix that holds more than one in so many expressions is joined by broadcast


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hashed(rules: DataFrame) -> DataFrame:
    """One row for each digest prefix, with the rules behind it. Rules that no address can fit are left out."""
    host, path = F.coalesce("host", F.lit("")), F.coalesce("path", F.lit(""))
    some = rules.where("verdict is not null").select(host.alias("host"), path.alias("path"), "verdict")
    some = some.where(~F.col("host").rlike("[/?#]") & F.col("path").rlike(r"(?s)^(/[^?#]*)?\z"))
    digest = F.sha2(F.concat(F.translate("host", UPPER, LOWER), "path"), 256)
    strength = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host"), (F.col("verdict") == "block").alias("blocks"))
    rule = F.struct(strength.alias("strength"), F.concat("host", "path").alias("rule"), "verdict", digest.alias("digest"))
    return some.select(F.substring(digest, 1, PREFIX).alias("prefix"), rule.alias("rule")).groupBy("prefix").agg(F.collect_set("rule").alias("rules"))


def _expressions(url: Column, rules: DataFrame) -> Column:
    """Digests of all host and path pairs of an address that are no longer than the longest rules."""
    path, inner = F.coalesce("path", F.lit("")), ~F.coalesce("path", F.lit("")).endswith("/")
    most = rules.agg(
        F.max(F.size(F.split(F.coalesce("host", F.lit("")), r"\."))).alias("labels"),
        F.max(F.size(F.split(path, "/")) - 1).alias("folders"),
        F.collect_set(F.when(inner, F.length(path))).alias("lengths"),  # of rules that end within a folder or file name
    ).first()
    labels, folders = F.split(host_of(url), r"\."), F.split(path_of(url), "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most.labels or 1))), lambda k: F.array_join(F.slice(labels, F.size(labels) - k + 1, k), "."))
    depth = F.least(F.size(folders) - 1, F.lit(most.folders or 0))
    whole = F.transform(F.filter(F.sequence(F.lit(0), depth), lambda k: k > 0), lambda k: F.concat(F.array_join(F.slice(folders, 1, k), "/"), F.lit("/")))
    lengths = F.filter(F.array(*(F.lit(n) for n in sorted(most.lengths))).cast("array<int>"), lambda n: n <= F.length(path_of(url)))
    paths = F.concat(whole, F.transform(lengths, lambda n: F.substring(path_of(url), F.lit(1), n)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.sha2(F.concat(h, p), 256))))


def _met(expressions: DataFrame, rules: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Expressions with the rules of their prefix. A table of rules too large to broadcast is shuffled, but for the few prefixes that many
    addresses share, such as those of large hosts."""
    if (rules.agg(F.sum(F.aggregate("rules", F.lit(0), lambda n, r: n + F.octet_length(r["rule"]) + 120))).first()[0] or 0) <= broadcast_bytes:
        return expressions.join(F.broadcast(rules), "prefix")
    counts = expressions.groupBy("prefix").count()
    least = counts.agg(F.sum("count")).first()[0] or 0
    hot = stored(counts.where(F.col("count") * HOT_SHARE > least).select("prefix"), "hot-prefixes")  # fewer than HOT_SHARE rows
    often = expressions.join(F.broadcast(rules.join(F.broadcast(hot), "prefix", "left_semi")), "prefix")
    return often.unionByName(expressions.join(F.broadcast(hot), "prefix", "left_anti").join(rules, "prefix"))


def judge_urls(df: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", *, default: str = "allow", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Key, host, path, rule (null if none fits) and verdict of each row; `rules` has the columns host, path and verdict."""
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").cast("string").alias("url"))
    digests = rows.select("key", "url", F.explode(_expressions(F.col("url"), rules)).alias("digest")).withColumn("prefix", F.substring("digest", 1, PREFIX))
    met = _met(digests, _hashed(rules), broadcast_bytes)
    met = met.select("key", "url", F.explode(F.filter("rules", lambda r: r["digest"] == F.col("digest"))).alias("rule"), F.lit(0).alias("row"))
    # every row comes once by itself, so that those without a rule and repeated ones are all there
    own = rows.select("key", "url", F.lit(None).cast(met.schema["rule"].dataType).alias("rule"), F.lit(1).alias("row"))
    judged = met.unionByName(own).groupBy("key", "url").agg(F.max("rule").alias("rule"), F.sum("row").alias("rows"))
    judged = judged.withColumn("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")))
    return judged.select(F.col("key").alias(key), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("rule.rule").alias("rule"), F.coalesce("rule.verdict", F.lit(default)).alias("verdict"))
