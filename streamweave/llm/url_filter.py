"""Allow or block URLs by rules, and by what the rules say about similar paths.

For each host, paths form a tree of segments. A segment stays a branch of its own only if
it is frequent under its parent and its labelled URLs are blocked at another rate than the
parent's; variable segments and branches that differ by chance merge into a wildcard. A
template is rejected when the smoothed share of blocked URLs among its labelled ones is
too high. URLs that a rule decides are the labelled ones.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPTH = 4
# A branch holds at least this share of its parent's URLs; rarer segments are variable.
BRANCH_SHARE = 0.02
# Standard errors by which a branch's rate has to differ from its parent's.
DISTANCE = 2.0
# Labelled URLs that the rate of the level above counts for.
PRIOR = 5.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both are empty if it is null or lacks `://`."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the rules (verdict, host, path) that fits, as struct(rule, verdict), or null.

    A rule fits its host and all subdomains, for paths that start with the rule's.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    return F.coalesce(*(
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, h, p in ordered), F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
               url_col: str = "url", most_blocked: float = 0.8) -> DataFrame:
    """(id, host, path, rule, verdict, template, blocked_share) of every row of `pages`.

    `rules` are (`allow` or `block`, host, path). The longest rule that fits decides;
    else the URL is blocked if its template's smoothed share of blocked URLs exceeds
    `most_blocked`. Templates without labelled URLs have the share of their host, and
    hosts without any that of all URLs. Null URLs have an empty host and path and are
    judged like others. Equal rows are judged alike; an empty table gives no rows.
    """
    host, path = host_and_path(F.col(url_col))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("found", found).select(
        "id", "host", "path", "found.rule", "found.verdict", (F.col("found.verdict") == "block").cast("int").alias("blocked"),
        F.filter(F.split("path", "/"), lambda s: s != "").alias("segments"), F.lit("").alias("template")).checkpoint()

    counts = [F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")]
    for depth in range(DEPTH):
        below = urls.withColumn("segment", F.get("segments", F.lit(depth)))
        children = below.where("segment is not null").groupBy("host", "template", "segment").agg(*counts)
        parents = children.groupBy(F.col("host").alias("h"), F.col("template").alias("t")).agg(
            *(F.sum(c).alias("all_" + c) for c in ("n", "labelled", "bad"))).checkpoint()
        rate = (F.col("all_bad") + 0.5) / (F.col("all_labelled") + 1)
        apart = F.abs(F.col("bad") - rate * F.col("labelled")) > DISTANCE * F.sqrt(rate * (1 - rate) * F.col("labelled"))
        branches = children.join(parents, F.expr("host = h and template = t")).where(
            (F.col("n") >= BRANCH_SHARE * F.col("all_n")) & apart).select(
            "h", "t", F.col("segment").alias("branch")).checkpoint()
        step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("branch", F.lit("*"))))
        urls = below.join(branches, F.expr("host = h and template = t and segment = branch"), "left").withColumn(
            "template", F.concat("template", step)).select(urls.columns).checkpoint()

    templates = urls.groupBy("host", "template").agg(*counts[1:]).checkpoint()
    every = templates.agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")).first()
    overall = ((every.bad or 0) + 0.5) / ((every.labelled or 0) + 2)
    hosts = templates.groupBy(F.col("host").alias("h")).agg(
        ((F.sum("bad") + PRIOR * overall) / (F.sum("labelled") + PRIOR)).alias("host_share"))
    shares = templates.join(hosts, F.expr("host = h")).select("h", F.col("template").alias("t"), (
        (F.col("bad") + PRIOR * F.col("host_share")) / (F.col("labelled") + PRIOR)).alias("blocked_share")).checkpoint()
    learned = F.when(F.col("blocked_share") > most_blocked, "block").otherwise("allow")
    return urls.join(shares, F.expr("host = h and template = t")).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "template", "blocked_share")
