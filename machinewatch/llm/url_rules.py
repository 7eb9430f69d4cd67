"""Allow and block rules on URL hosts and path prefixes.

A URL is expanded into every pair of a host suffix (with as many labels as some
rule's host) and a path prefix (of a length that some rule has).  The pairs meet the rules in an
equi-join on four bytes of their SHA-256 digest; the full digest confirms a
match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to a slash, question mark, hash or the end, in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The text after the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """The rule and verdict of each page's url.

    ``rules`` has host, path and verdict.  A rule fits its host and all its
    subdomains where the url's path begins with the rule's path.  The longest
    rule wins, counting host and path together; among equally long ones the
    longer host, then ``allow`` before ``block``.  Returns one row per input
    row: page_id, host, path, rule (null if none fits), verdict.  A null url,
    or one without ``://``, has an empty host and path and fits no rule.  Rules
    with a null host or path are ignored; other columns are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url").cast("string")).alias("host"),
                        path_of(F.col("url").cast("string")).alias("path"))
    rules = rules.where("host is not null and path is not null").select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())
    labels = lambda host: F.length(host) - F.length(F.replace(host, F.lit("."))) + 1
    counts = sorted(r[0] for r in rules.select(labels(F.col("rule_host"))).distinct().collect())
    suffixes = F.filter(F.array(*[F.when(labels(F.col("host")) >= n, F.substring_index("host", ".", -n)) for n in counts]).cast("array<string>"),
                        lambda s: s.isNotNull())
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>"),
                        lambda p: p.isNotNull())
    digest = lambda host, path: F.sha2(F.concat_ws("\n", host, path), 256)
    expressions = (urls.where("host <> ''").select("host", "path").distinct()
                   .withColumn("suffix", F.explode(suffixes))
                   .withColumn("digest", F.explode(F.transform(prefixes, lambda p: digest(F.col("suffix"), p))))
                   .withColumn("short", F.substring("digest", 1, 8)))
    keyed = rules.withColumn("rule_digest", digest(F.col("rule_host"), F.col("rule_path"))) \
        .withColumn("short", F.substring("rule_digest", 1, 8))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("rule_verdict") == "allow")
    chosen = (expressions.join(keyed, "short").where("digest = rule_digest")
              .groupBy("host", "path").agg(F.max_by(F.struct("rule_host", "rule_path", "rule_verdict"), rank).alias("r")))
    return urls.join(chosen, ["host", "path"], "left").select(
        "page_id", "host", "path", F.concat("r.rule_host", "r.rule_path").alias("rule"),
        F.coalesce("r.rule_verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page of the crawl."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages),
rules(h, p, v) AS (VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
                          ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
fits AS (
  SELECT page_id, arg_max(h || p, length(h || p)) AS rule, arg_max(v, length(h || p)) AS verdict
  FROM parts, rules
  WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)
  GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN fits USING (page_id)
"""
