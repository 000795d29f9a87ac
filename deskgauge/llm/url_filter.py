"""URL filtering with explicit rules, falling back to trust and distrust scores from the host graph.

Trust propagates from trusted seeds along links as personalised PageRank (Gyöngyi et al., "Combating
Web Spam with TrustRank", 2004). Distrust propagates backwards from blocked seeds, because a host
controls its outbound links but not its inbound links (Krishnan and Raj, "Anti-Trust Rank", 2006).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from deskgauge.operators.joins import lookup
from deskgauge.operators.reshape import union_all
from deskgauge.scratch import stage

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
TOLERANCE = 0.01
HOPS_PER_PASS = 4
MIN_DISTRUST = 0.2

# Keywords that flag gambling, pornography and spam sites when they match a whole hostname token.
BLOCKED_WORDS = (
    *("adult", "bets", "betting", "casino", "gambling", "payday", "pills"),
    *("poker", "porn", "spam", "viagra", "warez", "xxx"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)??href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_MIRROR_PREFIX_PATTERN = r"^(?:www|m)\.(?=.+\.)"
_SCORE_COLUMNS = ("trust", "distrust")


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits_host(self) -> Column:
        """Check whether the ``host`` column matches the rule's host or one of its subdomains."""
        return concat(lit("."), "host").endswith(f".{self.host}")


def extract_host(url: Column) -> Column:
    """Extract the lowercased host from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return _ascii_lower(_extract_url_part(url, 1))


def build_host_edges(pages_df: DataFrame) -> DataFrame:
    """Build cross-host edges: ``source``, ``target``, and the linking page count as ``weight``.

    A ``www.`` or ``m.`` host and its bare domain get an edge of weight 1 in each direction.
    """
    targets = regexp_extract_all("html", lit(_LINK_HOST_PATTERN), 1)
    source = extract_host(col("url"))
    # Add a self-link for each page so that hosts with no other links are still included.
    hosts = array_union(
        array(source), coalesce(transform(targets, _ascii_lower), array())
    )
    links_df = stage(
        pages_df.select(source.alias("source"), explode(hosts).alias("target"))
        .filter("source != ''")
        .groupBy("source", "target")
        .agg(count("*").alias("weight")),
        "host-links",
    )
    mirrors_df = (
        links_df.select(col("target").alias("mirror"))
        .filter(col("mirror").rlike(_MIRROR_PREFIX_PATTERN))
        .distinct()
        .select(
            "mirror", regexp_replace("mirror", _MIRROR_PREFIX_PATTERN, "").alias("bare")
        )
    )
    mirror_edges_df = mirrors_df.union(mirrors_df.select("bare", "mirror")).withColumn(
        "weight", lit(1)
    )
    return links_df.filter("source != target").union(mirror_edges_df)


def seed_hosts(
    hosts_df: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return ``host`` and ``seed`` verdict for hosts matching a blocked word or site-wide rule."""
    keywords = lit(list(blocked_words)).cast("array<string>")
    site_rule = _longest_matching_rule(
        [rule for rule in rules if rule.path in ("", "/")], lit("/")
    )
    seed = when(arrays_overlap(split("host", "[^a-z]+"), keywords), BLOCK)
    seeds_df = hosts_df.select(
        "host", seed.otherwise(site_rule["verdict"]).alias("seed")
    )
    return seeds_df.filter("seed is not null").distinct()


def propagate_trust(
    edges_df: DataFrame,
    seeds_df: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Propagate seed scores and return ``trust``, ``distrust`` and ``seed`` for each host reached.

    ``seeds_df`` has ``host`` and ``seed`` (allow or block); a host listed as both is blocked. The
    scores are personalised PageRanks, scaled so that each seed contributes 1 to its own score. The
    same threshold therefore works for any graph size.

    Scores never decrease. Iteration has no hop limit and converges when a pass increases no score
    by more than ``tolerance``, which is relative for scores above 1 and absolute otherwise.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "Scores settle only with a damping below 1 and a positive tolerance."
        )
    seeds_df = stage(
        seeds_df.groupBy("host").agg(F.max("seed").alias("seed")), "host-seeds"
    )
    initial_df = seeds_df.select(
        "host",
        (col("seed") == ALLOW).cast("double").alias("trust"),
        (col("seed") == BLOCK).cast("double").alias("distrust"),
    )

    def build_transitions(score: str, from_col: str, to_col: str) -> DataFrame:
        totals_df = edges_df.groupBy(from_col).agg(F.sum("weight").alias("total"))
        transition_weight = (damping * try_divide("weight", "total")).alias(
            f"{score}_share"
        )
        return lookup(edges_df, totals_df, [from_col]).select(
            col(from_col).alias("host"), col(to_col).alias("taker"), transition_weight
        )

    combined_df = union_all(
        [
            build_transitions("trust", "source", "target"),
            build_transitions("distrust", "target", "source"),
        ]
    )
    transitions_df = stage(combined_df.fillna(0.0), "host-arcs")
    scores_df = initial_df
    converged = transitions_df.isEmpty()
    while not converged:
        previous_df = scores_df
        for _ in range(HOPS_PER_PASS):
            contribs_df = lookup(transitions_df, scores_df, ["host"]).select(
                "taker",
                *(col(score) * col(f"{score}_share") for score in _SCORE_COLUMNS),
            )
            scores_df = (
                initial_df.union(contribs_df)
                .groupBy("host")
                .sum(*_SCORE_COLUMNS)
                .toDF("host", *_SCORE_COLUMNS)
            )
        scores_df = stage(scores_df, "host-scores")
        converged = _hosts_with_increased_scores(
            previous_df, scores_df, tolerance
        ).isEmpty()
    return stage(scores_df.join(seeds_df, "host", "left"), "host-scores")


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds_df: DataFrame | None = None,
    min_distrust: float = MIN_DISTRUST,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` and host ``trust`` and ``distrust`` per page.

    The longest matching rule applies, with ties going to block rules. If no rule matches, a seed
    host keeps its seed verdict. Any other host is blocked if its distrust is at least
    ``min_distrust`` and exceeds its trust. ``seeds_df`` defaults to the result of ``seed_hosts``.
    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no
    links, and links from duplicate pages are counted each time.
    """
    urls_df = pages_df.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        _extract_url_part(col("url"), 2).alias("path"),
    )
    edges_df = build_host_edges(pages_df)
    if seeds_df is None:
        seeds_df = seed_hosts(
            urls_df.select("host").union(edges_df.select("target")).distinct(), rules
        )
    scored_df = urls_df.join(
        propagate_trust(edges_df, seeds_df), "host", "left"
    ).fillna(0.0, list(_SCORE_COLUMNS))

    # Round so that floating-point error from summation order cannot break a tie.
    trust, distrust = (F.round(score, 9) for score in _SCORE_COLUMNS)
    link_verdict = when(
        (distrust >= min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    rule = _longest_matching_rule(rules, col("path"))
    return scored_df.select(
        *urls_df.columns,
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], "seed", link_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def _hosts_with_increased_scores(
    previous_df: DataFrame, current_df: DataFrame, tolerance: float
) -> DataFrame:
    baseline_df = previous_df.toDF(
        "host", *(f"earlier_{score}" for score in _SCORE_COLUMNS)
    )
    deltas = (
        (col(score) - zeroifnull(f"earlier_{score}")) / greatest(score, lit(1.0))
        for score in _SCORE_COLUMNS
    )
    return current_df.join(baseline_df, "host", "left").filter(
        greatest(*deltas) > tolerance
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))


def _longest_matching_rule(rules: Sequence[UrlRule], path: Column) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (
        when(
            rule.fits_host() & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in ranked
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
