"""URL filtering: stated rules first, then the purity of learnt path templates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosonic.session import materialize

#: Parts into which the paths of one host are dealt when they meet what is known of the host.
SPREAD = 16


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lowered) and ``path``; both are empty for null urls and urls without ``://``."""
    has = F.coalesce(F.instr("url", "://") > 0, F.lit(False))
    rest = F.expr("substring(url, instr(url, '://') + 3)")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": F.when(has, lowered).otherwise(""), "path": F.when(has, path).otherwise("")})


def _matched(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as (length, rule, verdict), or null."""
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    fits = [none, none]
    for rule in rules:
        fit = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith("path", F.lit(rule.path))
        name = rule.host + rule.path
        fits.append(F.when(fit, F.struct(F.lit(len(name)).alias("length"), F.lit(name).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.greatest(*fits)


def filter_urls(
    pages: DataFrame, rules: tuple[Rule, ...], repeats: float = 3.0, similar: float = 2.0, prior: float = 4.0, reject: float = 0.5
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share``.

    The longest rule that fits decides (ties: the later by name).  Pages under rules
    are also the labels of a path-template tree (see :func:`path_templates`).  Pages
    without a rule are blocked when the blocked share of their branch exceeds
    ``reject``.  Null urls have an empty host and path and are judged the same way.
    Existing columns of the added names are replaced, all others are kept.
    """
    added = ("host", "path", "rule", "verdict", "template", "blocked_share")
    kept = pages.drop(*added)
    page = F.struct(*(kept[c] for c in kept.columns)).alias("page")
    judged = with_host_and_path(kept.select(page, kept["url"])).withColumn("match", _matched(rules))
    label = F.when(F.col("match.verdict") == "block", 1).when(F.col("match").isNotNull(), 0)
    paths = judged.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count(label).alias("labelled"), F.coalesce(F.sum(label), F.lit(0)).alias("blocked")
    )
    known = path_templates(materialize(paths, "url-paths"), repeats, similar, prior)
    verdict = F.coalesce("match.verdict", F.when(F.col("blocked_share") > reject, "block").otherwise("allow"))
    return judged.join(known, ["host", "path"]).select(
        "page.*", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"), "template", "blocked_share"
    )


def path_templates(paths: DataFrame, repeats: float, similar: float, prior: float) -> DataFrame:
    """The template and blocked share of every path: ``host``, ``path``, ``template``, ``blocked_share``.

    ``paths`` are distinct, with their ``pages``, ``labelled`` and ``blocked`` counts.
    Each host's tree grows segment by segment, as deep as its paths differ.  Below
    a branch, segments that recur less than ``repeats`` times on average become a
    wildcard.  Branches side by side whose blocked shares lie within ``similar``
    standard errors of each other are merged.  A branch's share is smoothed by
    ``prior`` pages at the share of the branch above, so one without labels takes
    that of the nearest labelled branch.
    """
    sums = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    overall = paths.agg(*sums).select((F.coalesce("blocked", F.lit(0)) / F.greatest("labelled", F.lit(1))).alias("share")).first().share
    hosts = paths.groupBy("host").agg(*sums)
    hosts = hosts.select("host", _smoothed(F.lit(overall), prior).alias("share"))
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    tree = _met(paths.withColumn("parts", parts), hosts, ["host"]).withColumn("template", F.lit(""))
    done, depth = [], 0
    while True:
        segment = F.get("parts", F.lit(depth))
        nodes = tree.groupBy("host", "template").agg(
            F.sum("pages").alias("all_pages"), F.approx_count_distinct(segment).alias("values"), (F.min("path") < F.max("path")).alias("parted")
        )
        tree = _met(tree, nodes, ["host", "template"])
        wild = F.col("all_pages") < repeats * F.col("values")
        branch = F.when(segment.isNull(), "").when(wild, "/*").otherwise(F.concat(F.lit("/"), segment))
        # Written per level, as each level reads the one above several times.
        tree = materialize(tree.withColumn("branch", branch).drop("all_pages", "values"), "url-tree")
        # A branch that holds a single path, or a path that ends here, is told apart no further.
        ended = ~F.col("parted") | (F.col("branch") == "")
        left = F.when(F.col("branch") == "", F.col("template")).otherwise(F.concat("template", F.lit("/**")))
        done.append(tree.where(ended).select("host", "path", left.alias("template"), F.col("share").alias("blocked_share")))
        tree = tree.where(~ended)
        if tree.isEmpty():
            break
        shares = _branch_shares(tree, similar, prior)
        tree = _met(tree.drop("share"), shares, ["host", "template", "branch"])
        tree = tree.withColumn("template", F.concat("template", "branch")).drop("branch", "parted")
        depth += 1
    out = done[0]
    for level in done[1:]:
        out = out.union(level)
    return out


def _branch_shares(tree: DataFrame, similar: float, prior: float) -> DataFrame:
    """The blocked share of every branch (``host``, ``template``, ``branch``), branches with like shares taken together.

    Shares are rounded to hundredths first, so that no more than 101 meet per
    node; ordered, they part where neighbours differ by more than chance.
    """
    sums = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    node = ["host", "template"]
    branches = tree.groupBy(*node, "branch", "share").agg(*sums)
    branches = branches.withColumn("step", F.when(F.col("labelled") > 0, F.round(100 * F.col("blocked") / F.col("labelled"))))
    steps = branches.where("labelled > 0").groupBy(*node, "step", "share").agg(*sums)
    order = Window.partitionBy(*node).orderBy("step")
    n, before = F.col("labelled"), F.lag("labelled").over(order)
    pooled = (F.col("blocked") + F.lag("blocked").over(order) + 1) / (n + before + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / before))
    apart = (F.col("step") - F.lag("step").over(order)) / 100 > similar * error
    steps = steps.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("cluster", F.sum("apart").over(order))
    cluster = Window.partitionBy(*node, "cluster")
    steps = steps.withColumns({c: F.sum(c).over(cluster) for c in ("labelled", "blocked")})
    steps = steps.select(*node, "step", _smoothed(F.col("share"), prior).alias("own"))
    return branches.join(steps, [*node, "step"], "left").select(*node, "branch", F.coalesce("own", "share").alias("share"))


def _smoothed(share: Column, prior: float) -> Column:
    """The blocked share with ``prior`` more pages at a given share."""
    return (F.col("blocked") + prior * share) / (F.col("labelled") + prior)


def _met(paths: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Join paths with their node; the paths of one node are dealt to ``SPREAD`` join keys, as a host may hold most of them."""
    dealt = paths.withColumn("deal", F.pmod(F.xxhash64("path"), F.lit(SPREAD)))
    each = nodes.withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return dealt.join(each, [*keys, "deal"]).drop("deal")
