"""URL filtering by explicit rules and by a tree of path templates per host.

Explicit rules decide first. Every other URL is judged by its template: the
path's segments are walked level by level below each host, and segments that
vary from page to page (ids, dates, slugs) become wildcards. Sibling branches
whose labelled pages don't differ significantly are merged, so that sparse
branches share their evidence. A template is blocked when too few of its
labelled pages are good, after smoothing towards its host and the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgelens.llm.lineage import cut

# Segments that are variable by their shape: numbers, long hex ids, digits in a long run, long slugs.
VARIABLE_SHAPE = r"^[0-9]+(\.[A-Za-z0-9]+)?$|^[0-9a-fA-F-]{12,}$|[0-9]{5,}|^.{48,}$"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        answer = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, answer).otherwise(found)
    return found


def path_templates(urls: DataFrame, max_children: int = 32, max_depth: int = 16) -> DataFrame:
    """Generalise the paths of ``urls`` (host, path, good, labelled) into templates.

    Returns one row per distinct (host, path) with summed ``good`` and
    ``labelled`` and its template, split into ``parent`` and ``leaf``. A segment
    becomes ``*`` when its shape says so, or when its place in the tree has over
    ``max_children`` values that each occur rarely. Segments beyond
    ``max_depth`` count as one.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    paths = cut(
        urls.groupBy("host", "path")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
        .withColumn("segments", segments)
        .withColumn("parent", F.lit(""))
        .withColumn("leaf", F.lit(""))
    )
    deepest = paths.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(min(deepest, max_depth)):
        tail = F.concat_ws("/", F.slice("segments", level + 1, F.greatest(F.size("segments"), F.lit(1))))
        here = tail if level == max_depth - 1 else F.get("segments", F.lit(level))
        prefix = F.when(F.col("leaf") == "", F.col("parent")).otherwise(F.concat_ws("/", "parent", "leaf"))
        step = paths.withColumn("segment", here).withColumn("prefix", prefix)
        step = step.withColumn("by_shape", F.col("segment").rlike(VARIABLE_SHAPE))
        varied = (
            step.where("segment is not null and not by_shape")
            .groupBy("host", "prefix", "segment")
            .agg(F.sum("n").alias("n"))
            .groupBy("host", "prefix")
            .agg(F.count(F.lit(1)).alias("children"), F.sum("n").alias("pages"))
            .where((F.col("children") > max_children) & (F.col("pages") < 8 * F.col("children")))
            .select("host", "prefix", F.lit(True).alias("varied"))
        )
        wild = F.col("by_shape") | F.coalesce("varied", F.lit(False))
        deeper = F.col("segment").isNotNull()
        paths = cut(
            step.join(varied, ["host", "prefix"], "left").select(
                "host",
                "path",
                "n",
                "good",
                "labelled",
                "segments",
                F.when(deeper, F.col("prefix")).otherwise(F.col("parent")).alias("parent"),
                F.when(deeper, F.when(wild, "*").otherwise(F.col("segment"))).otherwise(F.col("leaf")).alias("leaf"),
            )
        )
    return paths.drop("segments")


def template_purity(paths: DataFrame, z: float = 1.96, strength: float = 10.0) -> DataFrame:
    """Merge similar sibling branches and give each its smoothed share of good pages.

    Siblings are ordered by their share; a new branch begins where the share
    steps up by more than ``z`` standard errors. ``strength`` is the weight of
    the prior, in labelled pages: a branch leans towards its host, a host
    towards the whole table, and that towards one half.

    Returns host, parent, leaf, ``template`` (the merged branch) and ``purity``.
    """

    def smoothed(good: str, labelled: str, prior: Column) -> Column:
        return (F.col(good) + prior * strength) / (F.col(labelled) + strength)

    nodes = paths.groupBy("host", "parent", "leaf").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
    overall = nodes.agg(
        (F.coalesce(F.sum("good"), F.lit(0)) + 0.5 * strength) / (F.coalesce(F.sum("labelled"), F.lit(0)) + strength)
    ).scalar()
    hosts = (
        nodes.groupBy("host")
        .agg(F.sum("good").alias("host_good"), F.sum("labelled").alias("host_labelled"))
        .select("host", smoothed("host_good", "host_labelled", overall).alias("host_purity"))
    )
    siblings = Window.partitionBy("host", "parent").orderBy("share", "leaf")
    share = smoothed("good", "labelled", F.col("host_purity"))
    before, before_n = F.lag("share").over(siblings), F.lag("labelled").over(siblings)
    middle = (F.col("share") + before) / 2
    error = F.sqrt(middle * (1 - middle) * (1 / (F.col("labelled") + strength) + 1 / (before_n + strength)))
    branches = (
        nodes.join(hosts, "host")
        .withColumn("share", share)
        .withColumn("apart", F.coalesce((F.col("share") - before > z * error).cast("int"), F.lit(0)))
        .withColumn("branch", F.sum("apart").over(siblings))
    )
    merged = Window.partitionBy("host", "parent", "branch")
    names = F.array_join(F.array_sort(F.collect_set("leaf").over(merged)), "|")
    good, labelled = F.sum("good").over(merged), F.sum("labelled").over(merged)
    return branches.select(
        "host",
        "parent",
        "leaf",
        F.concat(F.col("host"), F.col("parent"), F.lit("/"), names).alias("template"),
        ((good + F.col("host_purity") * strength) / (labelled + strength)).alias("purity"),
    )


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    min_purity: float = 0.5,
    max_children: int = 32,
) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url).

    ``labels`` (page_id, good boolean) covers some pages; repeated labels of a
    page are averaged. Returns page_id, host, path, rule, verdict, template and
    purity. Rows with a null url, or one without ``://``, have an empty host and
    path and are judged as one template. Repeated rows are kept.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = (
        labels.where("page_id is not null and good is not null")
        .groupBy("page_id")
        .agg(F.avg(F.col("good").cast("double")).alias("good"))
    )
    seen = urls.join(known, "page_id", "left").select(
        "host",
        "path",
        F.coalesce("good", F.lit(0.0)).alias("good"),
        F.col("good").isNotNull().cast("double").alias("labelled"),
    )
    paths = path_templates(seen, max_children)
    judged = paths.join(template_purity(paths), ["host", "parent", "leaf"]).select("host", "path", "template", "purity")
    by_rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_template = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    return (
        urls.join(judged, ["host", "path"], "left")
        .withColumn("found", by_rule)
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", by_template).alias("verdict"),
            "template",
            "purity",
        )
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page's URL.

    A page's last path number is the id of the document extracted from it, so
    the quality label of that document labels the page.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    number = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    documents = pages.select("page_id", number.try_cast("long").alias("doc_id"))
    quality = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    return judge_urls(pages, documents.join(quality, "doc_id").select("page_id", "good"))
