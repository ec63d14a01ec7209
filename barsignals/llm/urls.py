"""Filtering pages by their URLs: rules first, then what labelled pages tell about each path template."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """Blocks or allows a host with all its subdomains, where the path starts with `path`."""
    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# A segment with a digit, or one this long, varies from page to page.
LONG_SEGMENT = 30
# A template is rejected when fewer than half of its labelled pages are good. It starts with this
# many good and bad ones, so that a template without labels stays.
GOOD_BEFORE, BAD_BEFORE = 2.0, 1.0
# Branches whose shares of good pages differ by fewer standard errors than this are alike.
ALIKE_ERRORS = 2.0

# What a page doesn't show as its text, up to its end or that of the page.
NOT_TEXT = re.compile(r"<(script|style|head|nav|footer)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.DOTALL | re.IGNORECASE)
LINE_TAG = re.compile(r"</?(?:p|br|div|li|tr|h[1-6]|article|section)\b[^<>]*>", re.IGNORECASE)
TAG = re.compile(r"</?[a-z][^<>]*>|<![^<>]*>", re.IGNORECASE)


def text_of(html: str | None) -> str:
    """The text that a page shows, without its navigation and footer, one line for each paragraph."""
    text = unescape(TAG.sub("", LINE_TAG.sub("\n", NOT_TEXT.sub(" ", html or ""))))
    return "\n".join(filter(None, map(str.strip, text.split("\n"))))


def page_texts(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and `text` of every row of `pages`, from its `html`."""
    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(text_of, batch.column(2).to_pylist()), batch.column(2).type)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], schema.names)

    return pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(read, schema)


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty where there is no `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of `rule` (host and path) and `verdict`; else null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def template_of(path: Column) -> Column:
    """The path's segments with `*` for each that varies from page to page."""
    varies = lambda x: x.rlike("[0-9]") | (F.length(x) >= LONG_SEGMENT)
    segments = F.array_remove(F.split(path, "/"), "")
    return F.transform(segments, lambda x: F.when(varies(x), F.lit("*")).otherwise(x))


def purity(good: Column, n: Column) -> Column:
    """The share of good pages among `n` labelled ones, smoothed."""
    return (good + GOOD_BEFORE) / (n + GOOD_BEFORE + BAD_BEFORE)


def template_verdicts(labelled: DataFrame) -> DataFrame:
    """Columns `host`, `template` and `good_share` from `host`, `path` and `good` (boolean, or null).

    The templates of a host are the leaves of a tree of path segments, and every node up to the host
    counts the labelled pages below it. From the host down, a branch whose share of good pages is
    like that of the branch above is judged together with it, and so is one without labels; any other is
    judged by its own pages. Leaves are counted before they are shuffled.
    """
    leaves = labelled.select("host", template_of(F.col("path")).alias("template"), "good")
    leaves = leaves.groupBy("host", "template").agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
    node = lambda depth: F.struct(depth.alias("depth"), F.xxhash64(F.slice("template", F.lit(1), depth)).alias("segments"))
    above = leaves.withColumn("node", F.explode(F.transform(F.sequence(F.lit(0), F.size("template")), node)))
    nodes = above.groupBy("host", "node").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    ways = above.select("host", "template", "node").join(nodes, ["host", "node"])
    ways = ways.groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("node.depth", "n", "good"))).alias("way"))

    def judged_with(branch: Column, below: Column) -> Column:
        share = F.try_divide(branch["good"], branch["n"])
        error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / below["n"])
        alike = F.abs(F.try_divide(below["good"], below["n"]) - share) <= ALIKE_ERRORS * error
        return F.when((below["n"] == 0) | alike, branch).otherwise(below)

    branch = F.aggregate("way", F.get("way", F.lit(0)), judged_with)
    return ways.select("host", "template", branch.alias("branch")).select(
        "host", "template", purity(F.col("branch.good"), F.col("branch.n")).alias("good_share"))


def judge(pages: DataFrame, good: str | None = None, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """`page_id`, `host`, `path`, `rule` and `verdict` (`block` or `allow`) of every row of `pages`.

    The longest fitting rule decides. Pages without a rule go by their template, which learns from the
    boolean column `good` of all pages, also of those with a rule; null is no label, and without any
    label on a host its pages are allowed. `pages` is read twice, so store it first when it is costly to make.
    A null URL, or one without `://`, has an empty host and path; all such pages share one template.
    """
    label = F.col(f"`{good}`") if good else F.lit(None).cast("boolean")
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), label.alias("good"))
    learnt = template_verdicts(split)
    split = split.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("template", template_of(F.col("path")))
    own = F.when(F.col("good_share") < 0.5, "block").otherwise("allow")
    return split.join(learnt, ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), "good_share")
