"""Judge URLs by host rules and, where none fits, by a tree of path templates per host."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwell.llm.texts import saved

#: Path segments that name one page, not a section: numbers, dates, long hexadecimal ids, with or without an ending.
VARIABLE = r"^([0-9][0-9._-]*|[0-9a-fA-F-]{8,})(\.[A-Za-z0-9]{1,5})?$"
#: Words in a host's name that mark its pages as unwanted examples.
SUSPECT = ("spam", "casino", "pills", "bets", "betting", "adult", "porn", "xxx", "viagra", "ads", "loans")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), r"^[^?#]*", 0)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (such as `example.com/en/`) whose host or parent domain and path beginning fit."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _template_tree(cells: DataFrame, depth: int, rare: int, many: int, similar: float) -> DataFrame:
    """Give every cell its template, level by level from the host down."""
    above = ["host"]
    for level in range(depth):
        seg, node = f"seg{level}", f"node{level}"
        counts = [F.sum(c).alias(c) for c in ("pages", "known", "bad")]
        child = cells.groupBy(*above, seg).agg(*counts)
        parent = child.groupBy(*above).agg(
            F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad"), F.count("*").alias("branches")
        )
        share = F.try_divide("all_bad", "all_known")
        noise = F.sqrt(F.try_divide(share * (1 - share), "known"))
        alike = F.abs(F.try_divide("bad", "known") - share) <= similar * noise
        # Without examples nothing is known to be alike, and the branch keeps its name.
        varies = (F.col("pages") < rare) & (F.col("branches") >= many)
        named = F.when((F.col(seg) == "") | ~(varies | F.coalesce(alike, F.lit(False))), F.col(seg))
        merged = child.join(parent, above).select(*above, seg, F.coalesce(named, F.lit("*")).alias(node))
        cells = saved(cells.join(merged, [*above, seg]), "url-templates")
        above.append(node)
    return cells


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    suspect_words: Sequence[str] = SUSPECT,
    depth: int = 3,
    rare: int = 5,
    many: int = 20,
    similar: float = 2.0,
    prior: float = 0.1,
    prior_pages: float = 4.0,
    reject_at: float = 0.6,
) -> DataFrame:
    """A verdict (`allow` or `block`) for every URL.

    `rules` are (rule, verdict) pairs; the longest that fits decides. The others
    are judged by their path template: each host's paths form a tree, whose first
    `depth` levels are single segments and whose last one is all that follows. In it,
    segments that name single pages, segments with fewer than `rare` pages among
    `many` siblings or more, and branches whose share of unwanted examples is within `similar` standard
    errors of their parent's become the wildcard `*`. Examples are the pages
    that a rule decides and those whose host has a suspect word. A template is
    blocked when its share of unwanted examples, smoothed towards `prior` with
    the weight of `prior_pages` pages, is `reject_at` or more.

    Returns id, `host`, `path`, `rule` (null if none fits), `verdict`, `template`
    and `purity`. Null URLs and those without `://` have an empty host and path
    and are allowed. Repeated rows are judged each; other columns are not read.
    """
    host, path = url_parts(F.col("url"))
    urls = (
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
        .select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    )
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules:
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    segments = F.split(F.substring("path", 2, 1 << 20), "/")
    urls = urls.withColumn("by_rule", by_rule)
    plain = F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))
    urls = urls.withColumn("segments", plain)
    single = [F.coalesce(F.get("segments", F.lit(i)), F.lit("")).alias(f"seg{i}") for i in range(depth)]
    rest = F.array_join(F.slice("segments", depth + 1, F.size("segments")), "/").alias(f"seg{depth}")
    urls = urls.select("*", *single, rest).drop("segments")
    levels = depth + 1
    keys = ["host", *(f"seg{i}" for i in range(levels))]
    suspect = F.col("host").rlike(r"(^|[.-])(" + "|".join(suspect_words) + r")([.-]|$)")
    example = F.when(suspect | (F.col("by_rule") == "block"), 1).when(F.col("by_rule") == "allow", 0)
    cells = urls.groupBy(*keys).agg(
        F.count("*").alias("pages"), F.count(example).alias("known"), F.coalesce(F.sum(example), F.lit(0)).alias("bad")
    )
    cells = _template_tree(saved(cells, "url-templates"), levels, rare, many, similar)
    nodes = ["host", *(f"node{i}" for i in range(levels))]
    purity = (F.sum("bad") + prior * prior_pages) / (F.sum("known") + prior_pages)
    judged = cells.join(cells.groupBy(*nodes).agg(purity.alias("purity")), nodes)
    template = F.concat_ws("/", *nodes)
    verdict = F.coalesce("by_rule", F.when(F.col("purity") >= reject_at, "block").otherwise("allow"))
    return urls.join(judged.select(*keys, template.alias("template"), "purity"), keys, "left").select(
        F.col("page_id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "template", "purity"
    )
