"""Allow or block URLs using explicit rules, falling back to host reputation.

Most hosts have few or no labelled pages, so their bad-page rate is estimated with hierarchical
empirical Bayes. Each public suffix has a beta prior centred on the corpus, each registered domain
on its suffix, and each host on its domain. The prior strength at each level is estimated from the
variance between its groups. Reputation blocks a host only when the lower credible bound of its
posterior exceeds the threshold, which guards against noise in small samples.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from shelfward.functions.sql import literal, is_in, record
from shelfward.llm.beta import beta_quantile
from shelfward.llm.columns import unpack_with_results
from shelfward.llm.runtime import ship_package
from shelfward.operators.relational import attach, derive, derive_once, aggregate_by
from shelfward.sources.folders import materialize

# Common two-label public suffixes. Every top-level domain also counts as a suffix.
COMPOUND_SUFFIXES = tuple(
    """ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx
    com.sg com.tr com.tw edu.au gov.au gov.uk ne.jp net.au or.jp org.au org.uk
    blogspot.com github.io""".split()
)

_HOST_LEVELS = ("suffix", "domain", "site")
# Prior strength in pages (pseudo-counts): (min, max) bounds, and a default if it can't be estimated.
PRIOR_PAGES = (2.0, 200.0)
_DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule that matches URLs by host (including subdomains) and path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block") or not self.host:
            raise ValueError(f"A rule needs a host and must allow or block: {self}")

    def __str__(self) -> str:
        return self.host.lower() + self.path


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
    prior_pages: tuple[float, float] = PRIOR_PAGES,
) -> DataFrame:
    """Return every row of ``pages`` with an ``allow`` or ``block`` verdict for its ``url``.

    ``labelled_pages`` has a ``url`` column and a ``bad`` label; rows without a host or a label are
    ignored. These columns are added or replaced:

    - ``host``: from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and
      ``path``: from there up to ``?`` or ``#``. Both are empty if the URL is null or has no
      ``://``.
    - ``rule``: the longest matching rule, with ties broken by list order, or null.
    - ``verdict``: the rule's verdict. If no rule matches, ``block`` when ``bad_rate_low`` exceeds
      ``max_bad_rate``.
    - ``bad_rate`` and ``bad_rate_low``: see :func:`host_reputations`.

    Duplicate rows get the same verdict, and URLs are never truncated. Each host is scored once, and
    pages are shuffled only for the join on host.
    """
    parsed = _with_host_and_path(pages.selectExpr("struct(*) AS original", "url"))
    reputations = host_reputations(
        pages, labelled_pages, confidence, suffixes, prior_pages
    )
    scored = derive(attach(parsed, reputations, ["host"]), fit=_matching_rule(rules))
    reputation_verdict = f"if(bad_rate_low > {float(max_bad_rate)}D, 'block', 'allow')"
    result_exprs = {
        "host": "host",
        "path": "path",
        "rule": "fit.rule",
        "verdict": f"coalesce(fit.verdict, {reputation_verdict})",
        "bad_rate": "bad_rate",
        "bad_rate_low": "bad_rate_low",
    }
    return unpack_with_results(scored, pages.columns, result_exprs)


def host_reputations(
    pages: DataFrame,
    labelled_pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
    prior_pages: tuple[float, float] = PRIOR_PAGES,
) -> DataFrame:
    """Return one row per ``host`` in the URLs of ``pages``, scored using ``labelled_pages``.

    ``bad_rate`` is the posterior mean, and ``bad_rate_low`` the lower credible bound at the given
    confidence. A host without labels falls back to its domain, its suffix or the corpus.

    Each level's prior strength is clipped to ``prior_pages``, since sparse labels can drive the
    estimate to zero or infinity. Pass a wide range such as ``(1e-6, 1e12)`` to avoid clipping.
    """
    if not (0 < confidence < 1 and 0 < prior_pages[0] <= prior_pages[1] < np.inf):
        raise ValueError(
            "The confidence must be between 0 and 1, and priors positive and finite"
        )
    ship_package(pages.sparkSession)
    hosts = _with_host_levels(
        _with_host_and_path(pages.select("url")).select("host").distinct(), suffixes
    )
    labels = _with_host_levels(
        _with_host_and_path(labelled_pages.select("url", "bad")), suffixes
    )
    return _with_posterior(hosts, labels, prior_pages).select(
        "host",
        expr("alpha / (alpha + beta) AS bad_rate"),
        _credible_lower_bound(confidence).alias("bad_rate_low"),
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each ``url``."""
    host, path = (
        f"coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {n}), '')"
        for n in (1, 2)
    )
    lowercase_host = f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return derive_once(df, host=lowercase_host, path=path)


def _with_host_levels(df: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add the ``site`` (no user or port), ``domain`` and ``suffix`` of each ``host``."""
    df = derive_once(df, site=r"regexp_replace(host, '^.*@|\\.?(:[0-9]*)?$', '')")

    def last_labels_expr(num_labels: int | str) -> str:
        return f"substring_index(site, '.', -({num_labels}))"

    sizes = sorted({suffix.count(".") + 1 for suffix in suffixes} | {1}, reverse=True)
    when_clauses = " ".join(
        f"WHEN {is_in(last_labels_expr(size), suffixes)} THEN {size}" for size in sizes
    )
    suffix_size = f"CASE {when_clauses} ELSE 1 END"
    is_ip_address = r"site RLIKE '^([0-9.]+$|\\[)'"
    return derive(
        df,
        domain=f"if({is_ip_address}, site, {last_labels_expr(f'{suffix_size} + 1')})",
        suffix=f"if({is_ip_address}, 'ip address', {last_labels_expr(suffix_size)})",
    )


def _matching_rule(rules: Sequence[Rule]) -> str:
    when_clauses = "".join(
        f" WHEN endswith('.' || host, {literal('.' + rule.host.lower())})"
        f" AND startswith(path, {literal(rule.path)})"
        f" THEN {record(rule=literal(str(rule)), verdict=literal(rule.verdict))}"
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    return (
        f"CASE{when_clauses} END"
        if when_clauses
        else "CAST(NULL AS struct<rule string, verdict string>)"
    )


def _with_posterior(
    df: DataFrame, labels: DataFrame, prior_pages: tuple[float, float]
) -> DataFrame:
    """Add the posterior parameters ``alpha`` and ``beta`` for each row's site."""
    valid_labels = labels.filter("site != '' AND bad IS NOT NULL")
    site_counts = aggregate_by(
        valid_labels, _HOST_LEVELS, "count(*) AS pages", "count_if(boolean(bad)) AS bad"
    )
    site_counts = materialize(site_counts, "host-outcomes")
    total_pages, total_bad = site_counts.selectExpr(
        "coalesce(sum(pages), 0)", "coalesce(sum(bad), 0)"
    ).first()

    # Start from the Jeffreys prior. ``pages`` and ``bad`` hold the counts not yet applied to it.
    df = derive(
        df, alpha="0.5D", beta="0.5D", pages=f"{total_pages}L", bad=f"{total_bad}L"
    )
    for depth, level in enumerate(_HOST_LEVELS):
        group_counts = aggregate_by(
            site_counts,
            _HOST_LEVELS[: depth + 1],
            "sum(pages) AS pages",
            "sum(bad) AS bad",
        )
        strength = float(
            np.clip(
                _estimate_prior_strength(group_counts, _HOST_LEVELS[:depth]),
                *prior_pages,
            )
        )
        own_counts = group_counts.selectExpr(
            level, "pages AS own_pages", "bad AS own_bad"
        )
        df = attach(df, own_counts, [level]).fillna(0, ["own_pages", "own_bad"])
        # Leave-one-out: exclude a group's own counts from its prior to avoid double counting.
        df = derive_once(
            df,
            weight="alpha + beta + pages - own_pages",
            mean="(alpha + bad - own_bad) / (alpha + beta + pages - own_pages)",
        )
        # Moment-match the variance to account for uncertainty in the parent's rate.
        effective_strength = f"{strength}D * weight / ({strength}D + weight + 1)"
        df = derive(
            df,
            alpha=f"{effective_strength} * mean",
            beta=f"{effective_strength} * (1 - mean)",
            pages="own_pages",
            bad="own_bad",
        ).drop("own_pages", "own_bad", "weight", "mean")
    return derive(df, alpha="alpha + bad", beta="beta + pages - bad")


def _estimate_prior_strength(
    group_counts: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the beta-binomial concentration of groups around their parents' rates.

    Uses the method of moments: the ANOVA estimator of the intraclass correlation, pooled across
    parents.
    """
    anova_terms = aggregate_by(
        group_counts,
        parent_keys,
        "sum(bad / pages * bad) - sum(bad) / sum(pages) * sum(bad) AS between",
        "sum(bad - bad / pages * bad) AS within",
        "count(*) - 1 AS between_freedom",
        "sum(pages) - count(*) AS within_freedom",
        "sum(pages) - sum(double(pages) * pages) / sum(pages) AS spread",
    ).drop(*parent_keys)
    totals = anova_terms.select(
        *(F.sum(name).alias(name) for name in anova_terms.columns)
    ).first()
    if not totals.within_freedom or not totals.between_freedom:
        return _DEFAULT_STRENGTH
    within_variance = totals.within / totals.within_freedom
    between_variance = (
        totals.between - totals.between_freedom * within_variance
    ) / totals.spread
    return within_variance / between_variance if between_variance > 0 else np.inf


def _credible_lower_bound(confidence: float) -> Column:
    """Return the ``1 - confidence`` quantile of Beta(``alpha``, ``beta``) as a column."""

    def compute_lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        params = np.stack((alpha.to_numpy(), beta.to_numpy()))
        unique_params, inverse = np.unique(params, axis=1, return_inverse=True)
        return pa.array(beta_quantile(*unique_params, 1 - confidence)[inverse])

    return arrow_udf(compute_lower_bound, "double")("alpha", "beta")
