"""Filtering pages by url: explicit rules first, then the reputation of the host.

A host's reputation is the share of bad pages among its labelled ones, shrunk toward that of
its registered domain, which is shrunk toward its suffix, and that toward the whole. Each level
is a beta-binomial model whose strength is estimated from the spread of the labelled counts, so
a host with few labels is judged mostly by its surroundings and one with many by its own pages.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the url's path starts with ``path``."""
    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
# Suffixes of two labels under which names are registered.
DOUBLE_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za"]

# A host is blocked if its share of bad pages is above this even at the lower end of its posterior.
MOST_BAD = 0.5
DEVIATIONS = 1.64
LEVELS = ["suffix", "domain", "host"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a url; both empty without ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(found(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), found(2)


def _rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of text and verdict, else null."""
    chosen = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("text"),
                                       F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _levels(host: Column) -> dict[str, Column]:
    labels = F.split(host, r"\.")
    size = F.when(F.substring_index(host, ".", -2).isin(DOUBLE_SUFFIXES), 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), F.size(labels)), ".")
    return {"suffix": last(size), "domain": last(size + 1), "host": host}


def _strength(counts: DataFrame, level: str) -> tuple[float, float]:
    """Overall share of bad pages and the prior's weight in pages, by the method of moments."""
    groups = counts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    row = groups.agg(F.count(F.lit(1)), F.sum("n"), F.sum("bad"), F.sum(F.col("n") * F.col("n").cast("double")),
                     F.sum(F.col("bad") * F.col("bad").cast("double") / F.col("n"))).first()
    units, n, bad, squares, spread = row
    if not n or bad in (0, n):
        return (bad / n if n else 0.0), 10.0
    share = bad / n
    excess = (spread - n * share * share) / (share * (1 - share)) - (units - 1)
    room = n - squares / n - (units - 1)
    correlation = min(0.99, max(0.001, excess / room if room > 0 else 0.1))
    return share, 1 / correlation - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of each labelled level from pages with ``host`` and ``bad`` (boolean).

    Returns (level, name, share, pages): the posterior mean share of bad pages and how many
    pages, labelled and prior together, it rests on. The top level has the name ''. Rows with
    a null in either column are ignored.
    """
    labelled = outcomes.where("host is not null and bad is not null")
    counts = (labelled.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("bad"))
              .withColumns({k: c for k, c in _levels(F.col("host")).items() if k != "host"}))
    share, result = F.lit(_strength(counts, "host")[0]), None
    current = counts.withColumn("share", share)
    for level in LEVELS:
        weight = F.lit(_strength(counts, level)[1])
        posterior = (current.groupBy(level, "share").agg(F.sum("n").alias("seen"), F.sum("bad").alias("seen_bad"))
                     .select(level, ((F.col("seen_bad") + weight * F.col("share")) / (F.col("seen") + weight)).alias("posterior"),
                             (F.col("seen") + weight).alias("pages")))
        rows = posterior.select(F.lit(level).alias("level"), F.col(level).alias("name"), F.col("posterior").alias("share"), "pages")
        result = rows if result is None else result.union(rows)
        current = current.drop("share").join(posterior.select(level, F.col("posterior").alias("share")), level)
    return result


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES, outcomes: DataFrame | None = None) -> DataFrame:
    """Return page_id, host, path, rule, verdict (allow or block) and bad_share for every page.

    ``pages`` needs page_id and url; other columns are ignored. ``outcomes`` are labelled pages
    (url, bad); without them the pages that a rule decides serve as labels. A page without a
    rule is blocked if its host's posterior share of bad pages is surely above MOST_BAD. Hosts
    never seen are judged by their domain or suffix, and allowed if that is unknown too. A null
    url has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    parsed = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("chosen", _rule(F.col("host"), F.col("path"), rules)))
    if outcomes is None:
        labels = parsed.where("chosen is not null").select("host", (F.col("chosen.verdict") == "block").alias("bad"))
    else:
        labels = outcomes.select(host.alias("host"), "bad")
    known = host_reputation(labels)
    # Judge each host once; pages then look their host up.
    hosts = parsed.select("host").distinct().withColumns({k: c for k, c in _levels(F.col("host")).items() if k != "host"})
    for level in LEVELS:
        own = known.where(F.col("level") == level).select(F.col("name").alias(level), F.struct("share", "pages").alias(f"{level}_known"))
        hosts = hosts.join(own, level, "left")
    best = F.coalesce(*[F.col(f"{level}_known") for level in reversed(LEVELS)])
    low = best["share"] - DEVIATIONS * F.sqrt(best["share"] * (1 - best["share"]) / (best["pages"] + 1))
    hosts = hosts.select("host", best["share"].alias("bad_share"), F.coalesce(low > MOST_BAD, F.lit(False)).alias("bad_host"))
    return (parsed.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("chosen.text").alias("rule"),
        F.coalesce(F.col("chosen.verdict"), F.when(F.col("bad_host"), "block").otherwise("allow")).alias("verdict"), "bad_share"))
