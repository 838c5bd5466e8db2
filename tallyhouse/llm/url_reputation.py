"""Classify URLs as allowed or blocked by rule, falling back to an empirical-Bayes host reputation."""

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.beta import beta_quantiles
from tallyhouse.llm.columns import ascii_lower, quoted_col, clean_text_col
from tallyhouse.llm.workers import add_library_to_worker_path
from tallyhouse.operators.skew import salted_lookup_join
from tallyhouse.storage.scratch import keep, materialize, work_folder

ALLOW, BLOCK = "allow", "block"
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0
DEFAULT_PRIOR_STRENGTH = 10.0
PRIOR_BAD_RATE = 0.1

# Common multi-label public suffixes. Any top-level domain also counts as a suffix.
MULTI_LABEL_SUFFIXES = (
    "co.uk",
    "org.uk",
    "ac.uk",
    "gov.uk",
    "com.au",
    "net.au",
    "org.au",
    "co.nz",
    "co.jp",
    "ne.jp",
    "co.kr",
    "co.in",
    "co.za",
    "com.br",
    "com.mx",
    "com.ar",
    "com.cn",
    "com.tw",
    "com.tr",
    "github.io",
    "blogspot.com",
)

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns each row's id, ``host``, ``path``, ``rule`` and ``verdict``, plus its host's ``bad_rate`` and
    ``bad_rate_bound``. ``is_bad`` is the page's label, or null if it is unlabelled.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a host is blocked
    when its bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``, based on the exact quantile of its
    beta posterior. Priors are hierarchical: a host's comes from the other hosts in its registered domain, a domain's
    from the other domains under its suffix, and a suffix's from the other suffixes. A few bad pages therefore do not
    block a host in a reputable domain, while a new host in a bad domain is blocked from the start. Prior strength
    is estimated from the variance between siblings across all labelled pages, and is always less than the
    effective sample size behind that prior.

    URLs that are null or lack ``://`` get an empty host and path, and share one reputation. The port, user info and
    a trailing dot do not affect a host's reputation, and an IP address is treated as its own domain. Duplicate rows
    are each counted and get identical results. Other columns are ignored, and empty input gives empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    add_library_to_worker_path(pages.sparkSession)
    host, path = (
        F.regexp_extract(clean_text_col(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = ascii_lower(host)
    site = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::[0-9]*+)?\z", "")
    parsed = pages.select(quoted_col(id_col), host, path, site, is_bad.cast("boolean"))
    urls = keep(parsed.toDF("id", "host", "path", "site", "bad"), "addresses")
    with work_folder(pages.sparkSession):
        reputations = keep(
            _with_lower_bounds(
                _compute_reputations(urls, multi_label_suffixes), confidence
            ),
            "reputations",
        )

    joined = salted_lookup_join(
        urls,
        reputations,
        "site",
        uses=F.col("pages"),
        total_uses=urls.count(),
        salt=F.col("id"),
    )
    bound = F.col("bound")
    matched_rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    verdict = F.coalesce(
        matched_rule["verdict"], F.when(bound > max_bad_rate, BLOCK).otherwise(ALLOW)
    )
    return joined.select(
        "id", "host", "path", matched_rule["rule"], verdict, "rate", bound
    ).toDF(id_col, *_RESULT_COLUMNS)


def is_junk_page(
    html: Column, *, min_chars: int = 50, max_noise_share: float = 0.05
) -> Column:
    """Heuristically flag unlabelled pages with too little visible text or too many symbols and exclamation marks."""
    markup_pattern = r"(?is)<(?:(script|style)\b.*?(?:</\1|\z))?[^>]*+>?|&(?!amp;)#?\w{1,8};|(?<=&)amp;"
    visible_text = F.regexp_replace(html, markup_pattern, "")
    char_count = F.length(visible_text)
    return (char_count < min_chars) | (
        F.regexp_count(visible_text, F.lit("[#*$%&|!]")) > max_noise_share * char_count
    )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _compute_reputations(
    urls: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    """Return the ``pages`` count, posterior mean ``rate`` and effective sample size ``weight`` of each ``site``."""
    site = F.col("site")
    suffix_pattern = "|".join([*map(re.escape, multi_label_suffixes), "[^.]*+"])
    is_ip = site.rlike(r"^(?:[0-9.]++\z|\[)")
    suffix = F.when(is_ip, "").otherwise(
        F.regexp_extract(site, rf"(?<![^.])(?:{suffix_pattern})\z", 0)
    )
    domain = F.when(is_ip, site).otherwise(
        F.regexp_extract(site, rf"(?<![^.])(?:[^.]*+\.)?(?:{suffix_pattern})\z", 0)
    )
    counts = (
        F.count("*").alias("pages"),
        F.count("bad").alias("known"),
        F.count_if("bad").alias("bad"),
    )
    levels = {"world": F.lit(0), "suffix": suffix, "domain": domain}
    sites = materialize(urls.groupBy("site").agg(*counts).withColumns(levels), "sites")

    sums = [F.sum(name).alias(name) for name in ("pages", "known", "bad")]
    total_pages = urls.count()
    priors = (
        sites.groupBy("world")
        .agg(*sums)
        .withColumns({"prior": F.lit(PRIOR_BAD_RATE), "strength": F.lit(MIN_STRENGTH)})
    )
    for parent_level, level in pairwise([*levels, "site"]):
        parents = priors.select(
            parent_level,
            F.struct("pages", "known", "bad", "prior", "strength").alias("parent"),
        )
        children, parent = sites.groupBy(parent_level, level).agg(*sums), F.col(
            "parent"
        )
        children = materialize(
            salted_lookup_join(
                children,
                parents,
                parent_level,
                uses=parent["pages"],
                total_uses=total_pages,
                salt=F.col(level),
            ),
            level,
        )
        # Exclude a child's own labels from its prior (leave-one-out), or they would be counted once per level.
        labelled_count, bad_count = (
            parent[name] - F.col(name) for name in ("known", "bad")
        )
        prior = _posterior_mean(
            parent["prior"], parent["strength"], labelled_count, bad_count
        )
        strength = _inherited_strength(
            parent["strength"] + labelled_count, _estimate_prior_strength(children)
        )
        priors = children.withColumns({"prior": prior, "strength": strength})
    rate = _posterior_mean(*map(F.col, ("prior", "strength", "known", "bad")))
    return priors.select(
        "site",
        "pages",
        rate.alias("rate"),
        (F.col("strength") + F.col("known")).alias("weight"),
    )


def _with_lower_bounds(reputations: DataFrame, confidence: float) -> DataFrame:
    """Add the lower credible ``bound`` of each site's rate, computed once per site rather than per page."""

    @F.arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantiles(1 - confidence, alpha.to_numpy(), beta.to_numpy())
        )

    rate, weight = F.col("rate"), F.col("weight")
    return reputations.withColumn(
        "bound", lower_bound(rate * weight, (1 - rate) * weight)
    ).drop("weight")


def _posterior_mean(
    prior: Column, strength: Column, labelled_count: Column, bad_count: Column
) -> Column:
    return (prior * strength + bad_count) / (strength + labelled_count)


def _inherited_strength(parent_weight: Column, strength: float) -> Column:
    """Return the beta prior strength that combines uncertainty in the parent's rate with variance between siblings."""
    return parent_weight * strength / (parent_weight + strength + 1)


def _estimate_prior_strength(children: DataFrame) -> float:
    """Estimate the prior strength of a parent's rate, in pages, by the beta-binomial method of moments.

    Sibling rates vary around the parent's rate through sampling noise, plus overdispersion from the
    intraclass correlation 1 / (strength + 1).
    """
    labelled_count = F.col("known")
    parent_rate = F.col("parent.bad") / F.col("parent.known")
    sampling_var = (
        parent_rate * (1 - parent_rate) * (1 - labelled_count / F.col("parent.known"))
    )
    observed_var = labelled_count * (F.col("bad") / labelled_count - parent_rate) ** 2
    excess_var, scale = (
        children.where(labelled_count > 0)
        .agg(
            F.sum(observed_var - sampling_var),
            F.sum(sampling_var * (labelled_count - 1)),
        )
        .first()
    )
    if not scale:
        return DEFAULT_PRIOR_STRENGTH
    return (
        min(max(scale / excess_var - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess_var > 0
        else MAX_STRENGTH
    )
