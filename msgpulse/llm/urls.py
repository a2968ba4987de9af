"""Judging urls by host rules and by a tree of path templates for each host.

Paths are generalised segment by segment.  Segments that look like numbers, keys
or dates become wildcards at once.  Sections of a site whose share of bad urls is
statistically like that of all their siblings are merged into one wildcard; those
that differ keep their names, however small they are, and those without any label
stay apart.  A template is rejected when too many of its labelled urls are bad; the
share is smoothed, so a few labels reject nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from msgpulse.session import new_work_dir

#: Share of bad urls where nothing is known, and its weight in urls.
PRIOR, SMOOTHING = 0.1, 5.0
#: Share of bad urls from which on a template is rejected.
REJECT = 0.6
#: With fewer labelled urls even a wholly bad template isn't rejected, so it is divided no further.
DIVIDED = (REJECT - PRIOR) * SMOOTHING / (1 - REJECT)
#: Standard errors by which a section's share may differ from that of all its siblings and still count as alike.
ALIKE = 4.0
ANY = "*"
#: Merged sections: without labels, and those alike. No path holds a hash, so no section has such a name.
UNKNOWN, SIMILAR = "*#unknown", "*#similar"


def host(url: Column) -> Column:
    """After the first :// up to a slash, question mark, hash or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """After the host up to a question mark, hash or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule (verdict, host, path) that fits, and its verdict; both null without one.

    A rule fits its host and all subdomains, if the path starts with the rule's path."""
    rule = verdict = F.lit(None).cast("string")
    for judged, at, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == at) | F.endswith(host, F.lit(f".{at}"))) & F.startswith(path, F.lit(start))
        rule, verdict = F.when(fits, at + start).otherwise(rule), F.when(fits, judged).otherwise(verdict)
    return rule, verdict


def segments(path: Column) -> Column:
    """All segments, with numbers, dates, hexadecimal keys and very long ones as wildcards."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(
        s.rlike(r"^[0-9._-]+(?:\.[A-Za-z]{2,5})?$|^[0-9A-Fa-f-]{12,}$|[0-9]{4}|.{60}"), ANY).otherwise(s))


def section_name(segment: Column, labelled: Column, bad: Column, all_labelled: Column, all_bad: Column) -> Column:
    """The name under which a section goes on: its own, or that of the merged ones.

    A section is alike if the siblings' common share lies in the score interval around
    its own.  It joins bad siblings only if it leans that way itself."""
    common, own, square = all_bad / all_labelled, bad / labelled, ALIKE ** 2
    alike = F.abs(own - common) <= F.sqrt(square * common * (1 - common) / labelled) + 1e-9
    return F.when(labelled == 0, UNKNOWN).when(alike & ((common < REJECT) | (own >= REJECT)), SIMILAR).otherwise(segment)


def path_templates(urls: DataFrame) -> DataFrame:
    """The template of every (host, segments) and its smoothed share of bad urls.

    ``urls`` has host, segments, and how many urls are ``labelled`` and ``bad``.  One
    level of the trees is settled at a time, from sums over its branches, as long as
    any template can be divided: a host with very many urls or sections is never gathered."""
    spark, folder = urls.sparkSession, new_work_dir(urls.sparkSession, "url-templates")
    sums = [F.sum(c).alias(c) for c in ("labelled", "bad")]
    open_, level = urls.withColumn("template", F.lit("")), 0
    while True:
        here = open_.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        branches = here.groupBy("host", "template", "segment").agg(*sums)
        common = branches.groupBy("host", "template").agg(F.sum("labelled").alias("_labelled"), F.sum("bad").alias("_bad"))
        name = section_name(*map(F.col, ("segment", "labelled", "bad", "_labelled", "_bad")))
        named = (branches.join(common, ["host", "template"])
                 .withColumn("next", F.concat("template", F.when(F.col("segment") == "", "").otherwise(F.concat(F.lit("/"), name)))))
        more = named.groupBy("host", "next").agg((F.sum("labelled") >= DIVIDED).alias("more"))
        settled = named.join(more, ["host", "next"]).select("host", "template", "segment", "next", "more")
        (here.join(settled, ["host", "template", "segment"])
         .select("host", "segments", "labelled", "bad", F.col("next").alias("template"), (F.col("more") & (F.size("segments") > level + 1)).alias("open"))
         .write.parquet(f"{folder}/level={level}"))
        open_ = spark.read.parquet(f"{folder}/level={level}").where("open").drop("open")
        if open_.isEmpty():
            break
        level += 1
    tree = spark.read.parquet(folder).where("not open")
    shares = tree.groupBy("host", "template").agg(((F.sum("bad") + SMOOTHING * PRIOR) / (F.sum("labelled") + SMOOTHING)).alias("share"))
    return tree.select("host", "segments", "template").join(shares, ["host", "template"])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url", bad_col: str | None = None) -> DataFrame:
    """Allows or blocks every url: by the longest rule that fits, else by its path template.

    ``rules`` are (verdict, host, path).  Templates are judged by labelled urls: those
    that a rule covers, and those whose ``bad_col``, if given, is true or false, for
    example from a look at the page's text.  Without evidence a url is allowed.  A url that is
    null or has no :// has an empty host and path, and is allowed unless a rule says
    otherwise.  Repeated rows each get a verdict; an empty table gives an empty result.
    Returns the id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share``."""
    seen = F.col(bad_col) if bad_col else F.lit(None).cast("boolean")
    rows = pages.select(id_col, host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"), seen.alias("_seen"))
    rule, ruled = rule_for(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "_ruled": ruled, "segments": segments(F.col("path"))})
    bad = F.coalesce(F.col("_ruled") == "block", "_seen")
    urls = rows.groupBy("host", "segments").agg(F.count(bad).alias("labelled"), F.count_if(bad).alias("bad"))
    return (rows.join(path_templates(urls), ["host", "segments"], "left")
            .select(id_col, "host", "path", "rule", F.coalesce("_ruled", F.when(F.col("share") >= REJECT, "block").otherwise("allow")).alias("verdict"),
                    "template", F.col("share").alias("bad_share")))
