"""URL filtering with manually maintained allow/block rules and a fallback to host reputation.

Reputation is an empirical Bayes estimate of a host's fraction of bad pages. The model is hierarchical: each host has a
beta prior centered on the estimate for its registered domain, each domain on its suffix, and each suffix on the global
estimate. The prior strength at each level is estimated from the variance between siblings. Hosts with few labelled
pages are therefore shrunk towards their parent, while hosts with many are scored mostly on their own labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName, alias_columns
from clientela.llm.text import ascii_lower
from clientela.operators.joins import join_totals, skew_join
from clientela.sources.workspace import StagingArea, materialize

# Second-level labels under which country-code registries issue domains, as in "co.uk" and "com.pe".
_SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "gob",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

_HOST_LEVELS = ("suffix", "domain", "site")


class UrlRule(NamedTuple):
    """An allow/block rule that matches a host and all its subdomains, for paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class ReputationSettings:
    """Blocking threshold and prior settings for host reputation.

    A host is blocked if its fraction of bad pages exceeds ``max_bad_share`` with the given ``confidence``. Prior
    strength is a pseudo-count of pages, clamped between ``weakest_prior`` and ``strongest_prior``. ``default_prior`` is
    used when there are no siblings to estimate it from. ``suffixes`` lists additional public suffixes, such as those of
    hosting services.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    weakest_prior: float = 2.0
    default_prior: float = 10.0
    strongest_prior: float = 200.0
    suffixes: tuple[str, ...] = ()


def url_host(url: ColumnOrName) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII-lowercased. Never null."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def url_path(url: ColumnOrName) -> Column:
    """Extract the text between the host and the next ``?`` or ``#``. Never null."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def compute_host_reputation(
    pages: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Compute the reputation of each host in ``pages``, given a ``url`` and a boolean ``bad`` (null if unlabelled).

    Each output row has ``site`` (the host without user info, port or trailing dot), ``domain``, ``suffix``, the
    ``labelled`` and ``bad`` page counts, the posterior parameters ``alpha`` and ``beta``, the posterior mean
    ``bad_share``, and ``bad_share_bound``, its lower bound at the configured confidence. Input rows are not
    deduplicated, and all rows without a host are grouped into one site.

    Each row also has the priors needed to score unseen hosts: ``domain_share``, ``suffix_share``, ``overall_share`` and
    ``prior_pages``, the host-level prior strength as a pseudo-count of pages.
    """
    sites = pages.groupBy(_extract_site("url").alias("site")).agg(
        *alias_columns(labelled=F.count("bad"), bad=F.count_if("bad"))
    )
    with StagingArea(pages.sparkSession) as staging:
        counts, levels = _add_domain_and_suffix(sites, settings.suffixes), []
        for depth in reversed(range(len(_HOST_LEVELS))):
            counts, parent_keys = staging.keep(counts), list(_HOST_LEVELS[:depth])
            strength = _estimate_prior_strength(counts, parent_keys, settings)
            levels.append((counts, parent_keys, strength))
            # Each child is one draw from its parent regardless of size, so a very large host cannot dominate its suffix.
            page_weight = (strength + 1) / (strength + F.col("labelled"))
            counts = counts.groupBy(*parent_keys).agg(
                *(F.sum(F.col(c) * page_weight).alias(c) for c in ("labelled", "bad"))
            )

        labelled, bad = counts.fillna(0).first()
        posterior, prior_cols = None, []
        for counts, parent_keys, strength in reversed(levels):
            if parent_keys:
                parent_priors = posterior.select(
                    *parent_keys, *prior_cols, F.col("bad_share").alias("prior")
                )
                counts = skew_join(counts, parent_priors, parent_keys)
            else:
                counts = counts.withColumn("prior", F.lit((bad + 0.5) / (labelled + 1)))
            prior_cols.append(f"{parent_keys[-1] if parent_keys else 'overall'}_share")
            counts = counts.withColumns(
                {prior_cols[-1]: F.col("prior"), "prior_pages": F.lit(float(strength))}
            )
            alpha, total = (
                F.col("prior") * strength + F.col("bad"),
                F.col("labelled") + strength,
            )
            posterior = counts.withColumns(
                {"alpha": alpha, "beta": total - alpha, "bad_share": alpha / total}
            )
        lower_bound = beta_lower_bound(
            F.col("alpha"), F.col("beta"), settings.confidence
        )
        return materialize(
            posterior.withColumn("bad_share_bound", lower_bound).drop("prior")
        )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound`` to every row of ``pages``.

    Existing columns with these names are replaced. The longest matching rule sets the verdict, with ties going to block
    rules. If no rule matches, the host's ``reputation`` is used. Unseen hosts are treated as having no labelled pages
    and fall back to the domain, suffix or global prior, in that order. If ``reputation`` is empty, it blocks no hosts.
    A ``url`` that is null or has no ``://`` gets an empty host and path. URLs may be of any length, and empty input
    produces empty output.
    """
    df = pages.select(
        *alias_columns(
            row=F.struct("*"),
            host=url_host("url"),
            path=url_path("url"),
            site=_extract_site("url"),
        )
    )
    unseen = _compute_priors(
        df.select("site").distinct().join(reputation, "site", "left_anti"),
        reputation,
        settings,
    )
    df = skew_join(
        df, materialize(reputation.select(*unseen.columns).union(unseen)), ["site"]
    )
    df = df.withColumn("fitting", _match_longest_rule(rules))
    reputation_verdict = F.when(
        F.col("bad_share_bound") > settings.max_bad_share, "block"
    ).otherwise("allow")
    df = df.withColumns(
        {
            "rule": F.col("fitting.rule"),
            "verdict": F.coalesce("fitting.verdict", reputation_verdict),
        }
    )
    row = F.col("row")
    for name in ("host", "path", "rule", "verdict", "bad_share", "bad_share_bound"):
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a beta distribution, using Paulson's cube-root approximation (1942).

    If a shape parameter is too small for the approximation, the bound is conservative (too low).
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(max(1.0, z * z / 4)))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    spread = F.sqrt(
        F.greatest(a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b, F.lit(0.0))
    )
    root = F.greatest(
        ((1 - a) * (1 - b) - z * spread) / ((1 - b) ** 2 - z * z * b), F.lit(0.0)
    )
    return alpha * root**3 / (alpha * root**3 + beta)


def _compute_priors(
    sites: DataFrame, reputation: DataFrame, settings: ReputationSettings
) -> DataFrame:
    """Compute ``bad_share`` and its lower bound for each ``site`` from its nearest ancestor in ``reputation``."""
    priors = _add_domain_and_suffix(sites, settings.suffixes)
    for level in ("domain", "suffix"):
        priors = skew_join(
            priors,
            reputation.groupBy(level).agg(
                F.max(f"{level}_share").alias(f"{level}_share")
            ),
            [level],
        )
    priors = join_totals(
        priors,
        reputation.agg(
            *alias_columns(overall=F.max("overall_share"), pages=F.max("prior_pages"))
        ),
        [],
    )
    share = F.col("bad_share")
    strength = F.col("pages")
    lower_bound = F.when(
        share.isNotNull(),
        beta_lower_bound(share * strength, (1 - share) * strength, settings.confidence),
    )
    priors = priors.withColumn(
        "bad_share", F.coalesce("domain_share", "suffix_share", "overall")
    )
    return priors.select("site", "bad_share", lower_bound.alias("bad_share_bound"))


def _extract_site(url: ColumnOrName) -> Column:
    return F.regexp_replace(
        F.substring_index(url_host(url), "@", -1), r"\.?(:[0-9]*)?\z", ""
    )


def _add_domain_and_suffix(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add each site's registered ``domain`` and public ``suffix``. An IP address is a domain with an empty suffix."""
    site = F.col("site")
    suffix_depth = F.when(
        site.rlike(rf"\.({'|'.join(_SECOND_LEVEL_LABELS)})\.[a-z]{{2}}\z"), 2
    ).otherwise(1)
    for depth in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        suffix_depth = F.greatest(
            suffix_depth,
            F.when(F.substring_index(site, ".", -depth).isin(*suffixes), depth),
        )
    is_ip = site.rlike(r"^([0-9.]+|\[.*\])\z")
    suffix, domain = (
        F.call_function("substring_index", site, F.lit("."), -suffix_depth - extra)
        for extra in (0, 1)
    )
    ancestor_cols = alias_columns(
        domain=F.when(is_ip, site).otherwise(domain),
        suffix=F.when(is_ip, "").otherwise(suffix),
    )
    return sites.select("site", *ancestor_cols, *sites.drop("site").columns)


def _estimate_prior_strength(
    children: DataFrame, parent_keys: list[str], settings: ReputationSettings
) -> float:
    """Estimate a level's prior strength, as a pseudo-count of pages, by the method of moments (Kleinman, 1973)."""
    labelled, bad = F.col("labelled"), F.col("bad")
    total = F.sum(labelled)
    share = F.sum(bad) / F.sum(labelled)
    variance = share * (1 - share)
    degrees_of_freedom = F.count("*") - 1
    by_parent = children.filter(labelled > 0).groupBy(*parent_keys)
    by_parent = by_parent.agg(
        (
            F.sum(bad / labelled * bad)
            - share * F.sum(bad)
            - variance * degrees_of_freedom
        ).alias("beyond_chance"),
        (variance * (total - F.sum(labelled**2) / total - degrees_of_freedom)).alias(
            "possible"
        ),
    )
    excess_variance, max_excess_variance = by_parent.agg(
        F.sum("beyond_chance"), F.sum("possible")
    ).first()
    if (max_excess_variance or 0) < 1e-9:
        return settings.default_prior
    strength = (
        max_excess_variance / excess_variance - 1
        if excess_variance > 0
        else settings.strongest_prior
    )
    return min(max(strength, settings.weakest_prior), settings.strongest_prior)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching a row's ``host`` and ``path``, with its ``verdict``; null if none matches."""
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                *alias_columns(
                    rule=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)
                )
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
