"""URL filtering by a tree of path templates for each host, learned from labelled pages.

Numbers and identifiers in a path become placeholders. From the root down, branches with too few pages become one
wildcard branch. From the leaves up, templates that differ in one segment merge if their labels do not differ
significantly. A template is rejected when its smoothed share of bad pages is high; it leans on its host's share,
and that on the corpus's. Explicit rules overrule the tree.

All of it is SQL. Pages are first reduced to their distinct paths, and every join back is salted, so one host or
template may hold most of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.frames import (
    column,
    checkpoint_and_clean_up,
    text_or_empty,
    with_group_aggregates,
)

ALLOW, BLOCK = "allow", "block"

# Words that give away gambling, pill, advertising and adult pages.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Twelve or more hexadecimal digits and hyphens, with a decimal digit among the first of them.
_HEX_ID_PATTERN = r"(?<![0-9A-Za-z])(?=[A-Fa-f]{0,11}[0-9])[0-9A-Fa-f]{8}[0-9A-Fa-f-]{4,}+(?![0-9A-Za-z])"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """Fits URLs on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    *,
    min_pages: int = 5,
    max_depth: int = 6,
    significance: float = 2.58,
    smoothing: float = 5.0,
    min_purity: float = 0.6,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) for every row.

    ``is_bad`` is each page's label, or null where it has none. A branch needs ``min_pages`` pages to keep its
    name, and stays apart from its siblings if it is ``significance`` standard errors off their share of bad
    pages. What lies ``max_depth`` or more segments deep counts as one segment. ``purity`` is the template's
    share of bad pages with ``smoothing`` imaginary pages added. The longest rule that fits decides, the first
    of equally long ones; otherwise a purity of ``min_purity`` blocks.

    A URL that is null or has no ``://`` has an empty host and path, and is judged with the others like it. Long
    URLs are taken whole. Repeated rows and null ids are kept and counted. Without any label nothing is rejected.
    An empty table gives no rows, and other columns are ignored.
    """
    url = text_or_empty(url_column)
    parsed = pages.select(
        column(id_column).alias("page_id"),
        F.translate(
            F.regexp_extract(url, _URL_PATTERN, 1),
            _ASCII_UPPERCASE,
            _ASCII_UPPERCASE.lower(),
        ).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    )
    parsed = checkpoint_and_clean_up(
        parsed.withColumn("shape", _normalise_path("path"))
    )
    shapes = parsed.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    # A path is empty or starts with a slash, so the segment at place 0 is the root.
    tree = checkpoint_and_clean_up(
        shapes.withColumn("segments", F.split("shape", "/", max_depth + 1))
    )
    depth, labelled, bad = tree.agg(
        F.max(F.size("segments")) - 1, F.sum("labelled"), F.sum("bad")
    ).first()
    levels = range(1, (depth or 0) + 1)
    for level in levels:
        tree = checkpoint_and_clean_up(
            _generalise_rare_segments(tree, level, min_pages)
        )
    for level in reversed(levels):
        tree = checkpoint_and_clean_up(
            _merge_similar_templates(tree, level, significance)
        )
    templates = checkpoint_and_clean_up(
        _with_purity(tree, bad / labelled if labelled else 0.0, smoothing)
    )

    # A shape's one template row is spread over its pages as an aggregate of their common group.
    both = parsed.drop("is_bad").unionByName(templates, allowMissingColumns=True)
    judged = with_group_aggregates(
        both, ["host", "shape"], "page_id", F.max("judgement").alias("found")
    )
    rule = _match_longest_rule(rules)
    by_tree = F.when(F.col("found.purity") >= min_purity, BLOCK).otherwise(ALLOW)
    return judged.where("judgement IS NULL").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], by_tree).alias("verdict"),
        "found.*",
    )


def contains_spam_words(
    html_column: str = "html", words: Sequence[str] = SPAM_WORDS
) -> Column:
    """A weak label for crawls that have none: whether the visible text has one of ``words``. Null without a page."""
    visible = F.regexp_replace(column(html_column), r"<[^<>]*+>", " ")
    return F.arrays_overlap(
        F.split(F.lower(visible), r"[^\p{L}]+"), F.array(*map(F.lit, words))
    )


def _normalise_path(path: str) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _sum_counts(prefix: str) -> list[Column]:
    return [F.sum(name).alias(f"{prefix}_{name}") for name in _COUNT_COLUMNS]


def _replace_segment(level: int, segment: str) -> Column:
    """The segments, with the one at ``level`` replaced by an expression."""
    return F.expr(
        f"transform(segments, (segment, place) -> if(place = {level}, {segment}, segment))"
    )


def _with_segment(tree: DataFrame, level: int, segment: str) -> DataFrame:
    return tree.select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        _replace_segment(level, segment).alias("segments"),
    )


def _generalise_rare_segments(tree: DataFrame, level: int, min_pages: int) -> DataFrame:
    branches = tree.withColumn("branch", F.slice("segments", 1, level + 1))
    counted = with_group_aggregates(
        branches, ["host", "branch"], "shape", *_sum_counts("branch")
    )
    return _with_segment(
        counted, level, f"if(branch_pages < {min_pages}, '*', segment)"
    )


def _merge_similar_templates(
    tree: DataFrame, level: int, significance: float
) -> DataFrame:
    """Merge the templates that differ only at ``level`` and whose labels could be a random draw from their pool.

    Those that are significantly worse than all of them together form a pool of their own.
    """
    own = checkpoint_and_clean_up(
        with_group_aggregates(tree, ["host", "segments"], "shape", *_sum_counts("own"))
    )
    own = own.withColumn("siblings", _replace_segment(level, "'*'"))
    among_all = checkpoint_and_clean_up(
        with_group_aggregates(own, ["host", "siblings"], "shape", *_sum_counts("all"))
    )
    among_all = among_all.withColumn(
        "suspect", F.expr(f"{_bad_page_z_score('all')} > {significance}")
    )
    pooled = with_group_aggregates(
        among_all, ["host", "siblings", "suspect"], "shape", *_sum_counts("pool")
    )
    stays = (
        f"own_pages = pool_pages OR abs({_bad_page_z_score('pool')}) > {significance}"
    )
    return _with_segment(
        pooled, level, f"if({stays}, segment, if(suspect, '{{suspect}}', '*'))"
    )


def _bad_page_z_score(pool: str) -> str:
    """How many more bad pages a template has than a draw of its size from ``pool`` would, in standard errors."""
    share = f"try_divide({pool}_bad, {pool}_labelled)"
    left_over = f"try_divide({pool}_labelled - own_labelled, {pool}_labelled - 1)"
    variance = f"own_labelled * {share} * (1 - {share}) * {left_over}"
    return (
        f"coalesce(try_divide(own_bad - own_labelled * {share}, sqrt({variance})), 0)"
    )


def _with_purity(tree: DataFrame, corpus_share: float, smoothing: float) -> DataFrame:
    """(host, shape, judgement), a struct of the shape's template and that template's purity."""
    by_host = checkpoint_and_clean_up(
        with_group_aggregates(tree, ["host"], "shape", *_sum_counts("host"))
    )
    counted = with_group_aggregates(
        by_host, ["host", "segments"], "shape", *_sum_counts("own")
    )
    host_share = (F.col("host_bad") + smoothing * corpus_share) / (
        F.col("host_labelled") + smoothing
    )
    purity = (F.col("own_bad") + smoothing * host_share) / (
        F.col("own_labelled") + smoothing
    )
    judgement = F.struct(
        F.array_join("segments", "/").alias("template"), purity.alias("purity")
    )
    return counted.select("host", "shape", judgement.alias("judgement"))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """The name and verdict of the rule that decides, or null."""
    fitting = [
        F.when(
            F.concat(F.lit("."), "host").endswith("." + rule.host.lower())
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *fitting, F.lit(None).cast("struct<name: string, verdict: string>")
    )
