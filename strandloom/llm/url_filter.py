"""Allow or block pages using URL rules, and propagate blocks to their aliases.

Redirects and canonical links group equivalent URLs into connected components. A block on any URL in
a component applies to all of its pages, except those explicitly allowed by their own rule.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.llm.urls import (
    normalise_url,
    extract_alias_links,
    extract_host,
    extract_path,
    resolve_url,
)
from strandloom.operators.components import connected_components
from strandloom.operators.joins import lookup
from strandloom.sources.scratch import materialize, tidy

_RULE_SCHEMA = pa.schema((name, pa.string()) for name in ("action", "host", "path"))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small table of ``(action, host, path)`` rules. Prefer files for large blocklists."""
    records = [dict(zip(_RULE_SCHEMA.names, rule, strict=True)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(records, _RULE_SCHEMA))


@tidy
def judge_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, alias_group, inherited_from)`` for each row.

    ``pages`` has ``(page_id, url, html)``, and ``rules`` has ``(action, host, path)`` with the
    actions ``allow`` and ``block``. A rule matches by path prefix on its host and all subdomains.
    The longest rule takes precedence, and ties resolve to ``allow``. Links are read from the HTML
    and from ``redirects``, a crawler log of ``(url, target)``. Blocks also propagate from URLs that
    appear only in links. A page with no matching rule or inherited block is allowed.

    A null URL, or one without ``://``, has an empty host and path and no aliases. Null HTML has no
    links. Duplicate rows get the same verdict, extra columns are ignored, and empty ``pages``
    produces an empty result.
    """
    parsed_pages = materialize(
        pages.select(
            "page_id", "url", extract_alias_links(F.col("html")).alias("links")
        )
    ).df
    html_links = parsed_pages.select("url", F.explode("links").alias("link"))
    links = html_links.select(
        "url", resolve_url(F.col("link"), F.col("url")).alias("target")
    )
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = materialize(links).df

    page_urls = parsed_pages.select("page_id", "url", F.lit(True).alias("is_page"))
    linked_urls = links.select(
        F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    with_rules = _match_rules(
        page_urls.unionByName(linked_urls, allowMissingColumns=True), rules
    )
    endpoints = (normalise_url(F.col(column)) for column in ("url", "target"))
    components = connected_components(links.select(*endpoints).toDF("src", "dst"))
    with_groups = materialize(
        lookup(
            with_rules,
            components.selectExpr("id AS address", "component_id"),
            "address",
            "left",
        )
        .withColumn("alias_group", F.coalesce("component_id", "address"))
        .drop("address", "component_id")
    ).df

    blocked_groups = (
        with_groups.where("NOT allows")
        .groupBy("alias_group")
        .agg(F.min("rule").alias("block"))
    )
    return lookup(
        with_groups.where("is_page"), blocked_groups, "alias_group", "left"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "if(coalesce(allows, block IS NULL), 'allow', 'block') AS verdict",
        "alias_group",
        "if(rule IS NULL, block, NULL) AS inherited_from",
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse each ``url`` and add the best match's ``rule`` and ``allows``, or nulls if unmatched."""
    url = F.col("url")
    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "address": normalise_url(url),
    }
    with_row_ids = urls.withColumns(
        {**parts, "row_id": F.monotonically_increasing_id()}
    )
    parsed_urls = materialize(with_row_ids.drop("url")).df
    domain_rules = materialize(
        rules.selectExpr(
            "lower(host) AS domain",
            "coalesce(path, '') AS prefix",
            "CASE action WHEN 'allow' THEN true WHEN 'block' THEN false "
            "ELSE raise_error('a rule must allow or block') END AS allows",
        ),
        depth=F.max(F.size(F.split("domain", r"\."))),
    )
    depths = F.sequence(F.lit(1), F.lit(domain_rules.metrics["depth"] or 1))
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    candidates = parsed_urls.select(
        "row_id", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    best_matches = (
        lookup(candidates, domain_rules, "domain")
        .where("startswith(path, prefix)")
        .withColumn("rule", F.concat("domain", "prefix"))
        .groupBy("row_id")
        .agg(F.max(F.struct(F.length("rule"), "allows", "rule")).alias("best"))
        .select("row_id", "best.rule", "best.allows")
    )
    return parsed_urls.join(best_matches, "row_id", "left").drop("row_id")
