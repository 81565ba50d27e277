"""URL filter with rules, and host reputations where no rule applies.

Pages that a rule decides are the labelled outcomes.  A host's rate of blocked
pages is shrunk towards that of its registered domain, the domain's towards its
suffix, and the suffix's towards the overall rate.  How strongly is estimated at
each level from how far the groups differ; the fewer groups there are to tell,
the more they are taken to differ.  A page without a rule is blocked only if its
host's rate is surely too high, so never for want of labelled pages.

Everything here is made of DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settled

#: verdicts by host and path prefix
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
MAX_BLOCKED = 0.5
SURE = 2.0  # standard deviations between the posterior mean and the limit

UNLIKE = 0.5  # how far groups are taken to differ before any is seen: the correlation of pages within a group
#: second-level names that belong to the suffix where a country follows, as in example.co.uk
SHARED_NAMES = ["ac", "co", "com", "edu", "gov", "net", "org"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL = "://([^/?#]*)([^?#]*)"


def with_rule(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule): parts of the URL and the longest rule that fits them."""
    url = F.coalesce("url", F.lit(""))
    out = pages.select(
        "page_id", F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _UPPER.lower()).alias("host"), F.regexp_extract(url, _URL, 2).alias("path")
    )
    rule = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):  # later ones go before
        host, slash, path = name.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule = F.when(fits, name).otherwise(rule)
    return out.withColumn("rule", rule)


def reputations(outcomes: DataFrame) -> DataFrame:
    """(host, blocked_rate, doubt) from (host, pages, blocked) with one row for each host.

    blocked_rate is the posterior mean, doubt its standard deviation.  pages and
    blocked count labelled pages and may be zero.
    """
    name = F.regexp_replace("host", r"^.*@|:[0-9]*$", "")
    parts = F.split(name, r"\.")
    wide = (F.length(F.element_at(parts, -1)) == 2) & F.get(parts, F.size(parts) - 2).isin(SHARED_NAMES) & (F.size(parts) > 2)
    levels = F.when(name.rlike(r"^[0-9.]+$"), F.size(parts)).when(wide, 2).otherwise(1)  # an address is its own suffix
    last = lambda n: F.array_join(F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), n), ".")
    hosts = settled(outcomes.withColumns({"domain": last(levels + 1), "suffix": last(levels)}), "hosts")
    sums = [F.sum(x).alias(x) for x in ("pages", "blocked")]
    suffixes = settled(hosts.groupBy("suffix").agg(*sums), "suffixes")
    # pages of a suffix are alike, so each suffix counts once for what to expect of others
    total = suffixes.where("pages > 0").agg(F.count("*").alias("seen"), F.sum(F.col("blocked") / F.col("pages")).alias("rates")).first()
    top = {"prior": F.lit(((total.rates or 0) + 1) / (total.seen + 2)), "prior_weight": F.lit(float(total.seen + 2))}

    def shrunk(groups: DataFrame, name: str) -> DataFrame:
        """Add the posterior mean and weight, given each group's prior mean."""
        chance = F.col("prior") * (1 - F.col("prior"))
        n = F.col("pages")
        apart = groups.agg(F.sum((F.col("blocked") - n * F.col("prior")) ** 2 - n * chance), F.sum(n * (n - 1) * chance), F.count_if(n > 1)).first()
        alike = min(max(apart[0] / apart[1], 1e-3), 0.5) if apart[1] else UNLIKE
        alike = (apart[2] * alike + UNLIKE) / (apart[2] + 1)
        # what is known of the level above bounds how much it can say
        weight = 1 / (F.lit(alike / (1 - alike)) + 1 / F.col("prior_weight"))
        return groups.withColumns({f"{name}_rate": (F.col("blocked") + weight * F.col("prior")) / (n + weight), f"{name}_weight": n + weight})

    suffixes = shrunk(suffixes.withColumns(top), "suffix")
    suffixes = suffixes.select("suffix", F.col("suffix_rate").alias("prior"), F.col("suffix_weight").alias("prior_weight"))
    domains = hosts.groupBy("domain", "suffix").agg(*sums).join(suffixes, "suffix")
    domains = shrunk(domains, "domain").select("domain", F.col("domain_rate").alias("prior"), F.col("domain_weight").alias("prior_weight"))
    found = shrunk(hosts.join(domains, "domain"), "host")
    doubt = F.sqrt(F.col("host_rate") * (1 - F.col("host_rate")) / (F.col("host_weight") + 1))
    return found.select("host", F.col("host_rate").alias("blocked_rate"), doubt.alias("doubt"))


def judged_pages(pages: DataFrame, rules: dict[str, str] = RULES, max_blocked: float = MAX_BLOCKED, sure: float = SURE) -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked_rate) for every page.

    A rule fits its host and all hosts below it, for paths that start with its
    path; the longest one wins.  Pages without a URL, or whose URL has no
    `://`, have an empty host and path and are judged like a host of that name.
    Pages with a null page_id and repeated pages are judged each.
    """
    pages = with_rule(pages, rules)
    blocking = [name for name, verdict in rules.items() if verdict == "block"]
    outcomes = pages.groupBy("host").agg(F.count("rule").alias("pages"), F.count_if(F.col("rule").isin(blocking)).alias("blocked"))
    poor = F.col("blocked_rate") - sure * F.col("doubt") > max_blocked
    verdict = F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocking)).otherwise(poor)
    return pages.join(reputations(outcomes), "host", "left").select(
        "page_id", "host", "path", "rule", F.when(verdict, "block").otherwise("allow").alias("verdict"), "blocked_rate"
    )
