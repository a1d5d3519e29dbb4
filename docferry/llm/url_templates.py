"""URL filter by a tree of path templates.

Paths of one host are read as a tree, a segment per level. Segments that vary, because they hold a digit or are rare,
become wildcards. Sibling branches whose labelled pages are blocked about equally often become one branch. A template
is blocked if enough of its labelled pages are, smoothed towards the share over all hosts.

The tree grows one level at a time from counts per host and path, so a host with very many pages costs no more than
its different templates. No step gathers the pages or branches of a host in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.common import staged

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ANYTHING = "*"


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeLimits:
    max_depth: int = 6  # deeper segments are left out of the template
    min_pages: int = 20  # a segment with fewer pages is a wildcard
    alike: float = 0.25  # width of a class of branches, as the arc sine of the root of their blocked share
    smoothing: float = 5.0  # labelled pages that the share over all hosts counts for
    min_purity: float = 0.8  # blocked share from which a template is blocked


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL, both empty without ``://``. The path ends before ``?`` and ``#``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(host, CAPITALS, CAPITALS.lower()), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Number of the longest rule that fits, or null. Meant for short lists of rules."""
    number = F.lit(None).cast("int")
    for i, rule in sorted(enumerate(rules), key=lambda r: len(str(r[1]))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        number = F.when(fits, i).otherwise(number)
    return number


def shape(path: Column, max_depth: int) -> Column:
    """Segments of a path, with a wildcard for each that holds a digit."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(F.slice(segments, 1, max_depth), lambda s: F.when(s.rlike(r"\d"), ANYTHING).otherwise(s))


def learn_templates(pages: DataFrame, limits: TreeLimits = TreeLimits()) -> DataFrame:
    """Grow the trees from pages with ``host``, ``shape`` (see ``shape``) and ``blocked`` (boolean, null if unlabelled).

    Returns for each host and shape its ``template``, ``purity`` (smoothed share of blocked pages) and ``reject``.
    """
    counts = pages.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.count_if("blocked").alias("bad")
    )
    tree = staged(counts.withColumn("template", F.lit("")), "url-shapes")
    total = tree.agg(F.max(F.size("shape")).alias("depth"), F.sum("labelled").alias("n"), F.sum("bad").alias("bad"))
    total = total.first()
    overall = total["bad"] / total["n"] if total["n"] else 0.0
    sums = [F.sum(c).alias(c) for c in ("n", "labelled", "bad")]

    def purity() -> Column:
        return (F.col("bad") + limits.smoothing * overall) / (F.col("labelled") + limits.smoothing)

    for level in range(total["depth"] or 0):
        at = tree.withColumn("segment", F.get("shape", F.lit(level)))
        branches = at.where("segment is not null").groupBy("host", "template", "segment").agg(*sums)
        few = F.col("n") < limits.min_pages
        alike = F.floor(F.asin(F.sqrt(purity())) / limits.alike)
        fixed = (F.col("segment") != ANYTHING) & ~few
        kind = F.when(~fixed, -2).when(F.col("labelled") == 0, F.xxhash64("segment")).otherwise(alike)
        branches = staged(branches.withColumn("kind", kind).withColumn("fixed", fixed), "url-branches")
        merged = branches.groupBy("host", "template", "kind").agg(
            F.min("segment").alias("least"), F.count("*").alias("members"), F.min("fixed").alias("fixed")
        )
        name = F.when(~F.col("fixed"), ANYTHING).when(F.col("members") == 1, F.col("least"))
        name = name.otherwise(F.concat(F.lit("{"), "least", F.lit(",+"), F.col("members") - 1, F.lit("}")))
        named = merged.select("host", "template", "kind", name.alias("name"))
        names = branches.join(named, ["host", "template", "kind"]).select("host", "template", "segment", "name")
        grown = at.join(names, ["host", "template", "segment"], "left")
        grown = grown.withColumn("template", F.concat("template", F.coalesce(F.concat(F.lit("/"), "name"), F.lit(""))))
        tree = staged(grown.select(tree.columns), "url-tree")
    judged = tree.groupBy("host", "template").agg(*sums).withColumn("purity", purity())
    judged = judged.select("host", "template", "purity", (F.col("purity") >= limits.min_purity).alias("reject"))
    return tree.select("host", "shape", "template").join(judged, ["host", "template"])


def judge_urls(
    pages: DataFrame, rules: list[Rule], limits: TreeLimits = TreeLimits(), key: str = "page_id", url: str = "url",
    blocked: str | None = None,
) -> DataFrame:
    """Judge every URL: by the longest rule that fits, else by its template.

    Templates learn from the pages that rules decide, and from the boolean column ``blocked`` if one is named. Returns
    the key, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (allow or block), ``template`` and
    ``purity``. A null URL or one without ``://`` has an empty host and path and is judged by their template.
    Repeated rows count and return as often as they occur. An empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url))
    known = F.col(blocked) if blocked else F.lit(None).cast("boolean")
    split = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), known.alias("known"))
    names, verdicts = F.array(*[F.lit(str(r)) for r in rules]), F.array(*[F.lit(r.verdict) for r in rules])
    ruled = split.withColumn("number", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "key", "host", "path", shape(F.col("path"), limits.max_depth).alias("shape"), "known",
        F.get(names, F.col("number")).cast("string").alias("rule"),
        F.get(verdicts, F.col("number")).cast("string").alias("ruled"),
    ) if rules else split.select(
        "key", "host", "path", shape(F.col("path"), limits.max_depth).alias("shape"), "known",
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("ruled"),
    )
    ruled = staged(ruled, "urls")
    examples = ruled.select("host", "shape", F.coalesce(F.col("ruled") == "block", "known").alias("blocked"))
    learned = learn_templates(examples, limits)
    verdict = F.coalesce("ruled", F.when(F.col("reject"), "block").otherwise("allow"))
    return ruled.join(learned, ["host", "shape"]).select(
        F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict"), "template", "purity"
    )
