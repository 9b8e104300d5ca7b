"""Allow or block URLs based on manual rules and learned host reputation.

Uses only built-in DataFrame expressions.
"""

import string
from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.llm.columns import unique_column_name
from loopmart.operators.materialize import broadcast_if_small, checkpoint

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
PUBLIC_SUFFIXES = tuple(
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr"
    " edu.au gov.uk net.au org.au org.uk".split()
)

_HOST_LEVELS = ["suffix", "domain", "site"]
# These bounds correspond to a prior weight between 0.5 and 1,000 pages.
_CORRELATION_RANGE = (1 / 1001, 2 / 3)
_DEFAULT_CORRELATION = 0.1


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, after the first ``://`` and up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, after the host and up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.4,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` to pages.

    ``rules`` maps a host and a path prefix, such as ``example.org/es/``, to ``allow`` or ``block``.
    A rule covers its host and all subdomains. The longest matching rule takes precedence, with ties
    going to the first. If no rule matches, a page is blocked when its host's bad-page rate exceeds
    ``max_bad_rate`` at the given confidence level. ``labelled_pages`` must have ``url`` and
    ``is_bad`` columns; see ``compute_host_reputation``.

    A URL that is null or has no ``://`` has an empty host and path, and all such URLs share one
    reputation. All input rows and their other columns are preserved.
    """
    rules = rules or {}
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("a rule's verdict must be 'allow' or 'block'")
    site_col = unique_column_name(pages, "_site")
    reputation_col = unique_column_name(pages, "_reputation")
    reputation = compute_host_reputation(
        pages, labelled_pages, confidence, suffixes
    ).select(
        F.col("site").alias(site_col),
        F.struct("bad_rate", "bad_rate_bound").alias(reputation_col),
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == "block"]
    is_blocked = F.when(
        F.col("rule").isNotNull(), F.col("rule").isin(block_rules)
    ).otherwise(F.col(reputation_col)["bad_rate_bound"] > max_bad_rate)
    return (
        pages.withColumns(
            {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
        )
        .withColumns(
            {
                "rule": _longest_matching_rule(rules),
                site_col: _normalize_host(F.col("host")),
            }
        )
        .join(broadcast_if_small(reputation), site_col)
        .withColumn("verdict", F.when(is_blocked, "block").otherwise("allow"))
        .withColumns(
            {
                name: F.col(reputation_col)[name]
                for name in ("bad_rate", "bad_rate_bound")
            }
        )
        .drop(site_col, reputation_col)
    )


def compute_host_reputation(
    pages: DataFrame,
    labelled_pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior bad-page rate and its lower bound for each ``site`` in either table.

    A site is a host without user info, port or trailing dot. Rates have hierarchical beta priors:
    a site's is centred on its registered domain's rate, a domain's on its suffix's rate, and a
    suffix's on the global rate. Each prior's weight is estimated from the variance among siblings.
    Counts are discounted accordingly when rolled up, so one huge host cannot dominate its domain.
    A node's own counts are excluded from its prior. An unlabelled site gets its domain's prior.

    Each row of ``labelled_pages`` counts once, and rows with a null ``is_bad`` are ignored. If
    there are no labels, every rate is 0.5.
    """
    all_pages = labelled_pages.select("url", F.col("is_bad").cast("int")).unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    sites = (
        all_pages.groupBy(_normalize_host(url_host(F.col("url"))).alias("site"))
        .agg(
            F.count("is_bad").alias("seen"), F.zeroifnull(F.sum("is_bad")).alias("bad")
        )
        .withColumns(_domain_and_suffix(F.col("site"), suffixes))
    )
    beta = F.col("weight") * (1 - F.col("prior")) + F.col("seen") - F.col("bad")
    alpha = F.col("weight") * F.col("prior") + F.col("bad")
    return _with_prior(sites, _HOST_LEVELS).select(
        *reversed(_HOST_LEVELS),
        F.col("seen").alias("n_labelled"),
        F.col("bad").alias("n_bad"),
        (alpha / (alpha + beta)).alias("bad_rate"),
        _beta_lower_bound(alpha, beta, confidence).alias("bad_rate_bound"),
    )


def _with_prior(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Add the ``prior`` mean and its ``weight`` (in pages) to nodes with ``seen`` and ``bad``."""
    nodes, parent_keys = checkpoint(nodes), keys[:-1]
    correlation = _intraclass_correlation(nodes, parent_keys)
    design_effect = 1 + F.greatest(F.col("seen") - 1, F.lit(0)) * correlation
    effective_count = F.col("seen") / design_effect
    effective_bad = F.col("bad") / design_effect
    parents = nodes.groupBy(*parent_keys).agg(
        F.sum(effective_count).alias("seen"), F.sum(effective_bad).alias("bad")
    )
    if parent_keys:
        parents = _with_prior(parents, parent_keys).select(
            *parent_keys,
            (F.col("seen") + F.col("weight")).alias("family_seen"),
            (F.col("bad") + F.col("weight") * F.col("prior")).alias("family_bad"),
        )
        nodes = nodes.join(broadcast_if_small(parents), parent_keys)
    else:
        # The global rate has a uniform prior: pseudo-counts of one good page and one bad.
        totals = parents.fillna(0).first()
        nodes = nodes.withColumns(
            {"family_seen": F.lit(totals.seen + 2), "family_bad": F.lit(totals.bad + 1)}
        )
    leave_one_out_count = F.col("family_seen") - effective_count
    # Account for both the variance among siblings and the uncertainty in the parent's rate.
    weight = 1 / (correlation + (1 - correlation) / (leave_one_out_count + 1)) - 1
    prior = (F.col("family_bad") - effective_bad) / leave_one_out_count
    return nodes.select(
        *keys, "seen", "bad", prior.alias("prior"), weight.alias("weight")
    )


def _intraclass_correlation(nodes: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the beta-binomial intraclass correlation by ANOVA, pooled over sibling groups."""
    group_stats = (
        nodes.filter("seen > 0")
        .groupBy(*parent_keys)
        .agg(
            F.count("*").alias("members"),
            F.sum("seen").alias("pages"),
            F.expr(
                "sum(pow(bad, 2) / seen) - try_divide(pow(sum(bad), 2), sum(seen)) AS between"
            ),
            F.expr("sum(bad - pow(bad, 2) / seen) AS within"),
            F.expr(
                "sum(seen) - try_divide(sum(pow(seen, 2)), sum(seen)) AS balanced_pages"
            ),
        )
        .filter("members > 1")
        .drop(*parent_keys)
    )
    sums = [F.sum(name).alias(name) for name in group_stats.columns]
    totals = group_stats.select(F.count("*").alias("families"), *sums).first()
    if not totals.families or totals.pages - totals.members < 1:
        return _DEFAULT_CORRELATION
    dof_between = totals.members - totals.families
    ms_between = totals.between / dof_between
    ms_within = totals.within / (totals.pages - totals.members)
    variance = ms_between + (totals.balanced_pages / dof_between - 1) * ms_within
    lower, upper = _CORRELATION_RANGE
    return (
        min(max((ms_between - ms_within) / variance, lower), upper)
        if variance > 0
        else lower
    )


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a lower beta quantile using the Wilson-Hilferty transform on a gamma ratio."""
    z = NormalDist().inv_cdf(confidence)
    bad_variance = 1 / (9 * alpha)
    good_variance = 1 / (9 * F.greatest(beta, F.lit(0.5)))
    bad_mean = 1 - bad_variance
    good_mean = 1 - good_variance
    margin = bad_mean**2 - z**2 * bad_variance
    deviation = F.sqrt(good_mean**2 * bad_variance + good_variance * margin)
    odds = (
        good_variance
        / bad_variance
        * (margin / (bad_mean * good_mean + z * deviation)) ** 3
    )
    return F.when((bad_mean > 0) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _domain_and_suffix(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract the registered ``domain`` and public ``suffix``. An IP address is its own domain."""
    is_ip_address = site.rlike(r"^(\[.*|[0-9.]+)\z")
    suffix = F.substring_index(site, ".", -1)
    domain = F.substring_index(site, ".", -2)
    for n_labels in sorted(
        {public_suffix.count(".") + 1 for public_suffix in suffixes}
    ):
        is_listed = F.substring_index(site, ".", -n_labels).isin(*suffixes)
        suffix = F.when(is_listed, F.substring_index(site, ".", -n_labels)).otherwise(
            suffix
        )
        domain = F.when(
            is_listed, F.substring_index(site, ".", -n_labels - 1)
        ).otherwise(domain)
    return {
        "domain": F.when(is_ip_address, site).otherwise(domain),
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
    }


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        matches_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return F.when(matches_host & F.col("path").startswith(slash + path), rule)

    longest_first = sorted(rules, key=len, reverse=True)
    return F.coalesce(*map(match_rule, longest_first), F.lit(None).cast("string"))
