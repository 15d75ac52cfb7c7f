"""URL filters: domain and path rules, then a list of blocked URLs.

The list may be long.  A blocked Bloom filter of its canonical URLs, of bounded
size, is sent to all executors.  It passes over almost every harmless URL without
a shuffle; the few possible hits meet the list in an exact hash join, which takes
out the filter's false positives.  A key sets one bit in each of the eight words
of one 512-bit block, so a lookup touches one row.  All steps are Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.frames import LOWER, UPPER, checkpointed

_WORDS = 8
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 18  # 16 MB

_TRACKING = r"(?<=[?&])(?:utm_[^=&#]*|ref|fbclid|gclid)=[^&#]*(?:&|(?=#)|$)"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


#: Regional rules of the default crawl policy.
RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, port, fragment, tracking parameters or last slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1), _TRACKING, "")
    return F.concat(F.regexp_replace(host_of(url), r"^www\.|:\d*$", ""), F.regexp_replace(path_of(url), r"/++$", ""),
                    F.regexp_replace(query, r"[?&]$", ""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _place(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> list[Column]:
    """The bit that a key sets in each word of its block."""
    digest = F.xxhash64(F.lit("bits"), key)
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(digest, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(_WORDS)]


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row per block in use: block and its eight words."""
    bits = [b.alias(f"w{k}") for k, b in enumerate(_bits(F.col(key)))]
    return (keys.select(_place(F.col(key), blocks).alias("block"), *bits).groupBy("block")
            .agg(*[F.bit_or(f"w{k}").alias(f"w{k}") for k in range(_WORDS)]))


def judge_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url: str = "url", listed_url: str = "url",
               rules: tuple[Rule, ...] = RULES, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """One row per page: host, path, rule and verdict (allow or block), and whether its URL is listed.

    The longest fitting rule decides; without one, listed URLs are blocked.
    Null URLs and those without ``://`` have an empty host and path, fit no rule
    and are allowed.  Repeated rows are judged one by one, repeated and null list
    entries count once or not at all.  An empty list blocks nothing; an empty
    table gives an empty result.  Other columns are ignored."""
    known = checkpointed(listed.filter(F.col(listed_url).contains("://"))
                         .select(canonical(F.col(listed_url)).alias("_known")).distinct())
    blocks = min(max_blocks, known.count() // KEYS_PER_BLOCK + 1)
    bloom = F.broadcast(bloom_filter(known, "_known", blocks))  # at most max_blocks rows of eight words
    parsed = pages.select(F.col(id_col), F.col(url).alias("_url"), host_of(F.col(url)).alias("host"),
                          path_of(F.col(url)).alias("path"))
    keyed = parsed.withColumn("_key", F.when(F.col("_url").contains("://"), canonical(F.col("_url"))))
    probed = keyed.join(bloom, _place(F.col("_key"), blocks) == F.col("block"), "left")
    maybe = F.lit(True)
    for k, bit in enumerate(_bits(F.col("_key"))):
        maybe = maybe & (F.col(f"w{k}").bitwiseAND(bit) != 0)
    probed = probed.select(*keyed.columns, F.coalesce(maybe & F.col("_key").isNotNull(), F.lit(False)).alias("_maybe"))
    exact = (probed.filter("_maybe").join(known, F.col("_key") == F.col("_known"), "left")
             .withColumn("listed", F.col("_known").isNotNull()).drop("_known"))
    judged = probed.filter("not _maybe").withColumn("listed", F.lit(False)).unionByName(exact)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (judged.withColumn("_rule", rule)
            .select(F.col(id_col), "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
                    "listed"))
