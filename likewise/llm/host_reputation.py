"""URL filtering by rules and by empirical-Bayes host reputation.

Labelled page outcomes (bad or not) are counted per host. A host's bad share is
shrunk towards its registered domain, the domain towards its suffix and the
suffix towards all pages, each time through a beta-binomial prior whose weight
is estimated from how much the level's shares really differ. A host is blocked
only when the lower bound of its posterior bad share passes the limit, so one bad
page on a little-known host does not condemn it. Explicit rules go first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.llm.text import lower_ascii
from likewise.session import materialize

LEVELS = ("suffix", "domain", "host")


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` plus host, path, registered domain (last two labels) and suffix (last label).

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z lower-cased; the path runs from there to ``?`` or ``#``. A null url or one
    without ``://`` has both empty.
    """
    mark = F.instr("url", "://")
    rest = F.when(mark > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    return (pages.withColumn("host", F.coalesce(host, F.lit("")))
            .withColumn("path", F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))
            .withColumn("domain", F.substring_index("host", ".", -2))
            .withColumn("suffix", F.substring_index("host", ".", -1)))


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as a struct (rule, verdict), or null.

    A rule (host, path, verdict) fits its host and every subdomain when the url's
    path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = (((F.col("host") == host) | F.endswith("host", F.lit(f".{host}")))
                & F.startswith("path", F.lit(path)))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _prior_weight(units: DataFrame) -> DataFrame:
    """One row (weight): the beta prior's pseudo-count for units (n, bad, prior), by moments.

    The excess of a unit's squared deviation over binomial noise, for each pair of its pages,
    measures the real differences between units. Every unit with two pages or more counts once,
    so that one with very many pages cannot set the weight for all; without any excess, the
    weight takes its upper limit.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    excess = F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - F.col("n") * noise
    share = F.try_divide(F.sum(excess / (F.col("n") * (F.col("n") - 1))), F.sum(noise))
    share = F.least(F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.001)), F.lit(0.5))
    return units.where("n > 1").agg((1 / share - 1).alias("weight"))


def host_posteriors(outcomes: DataFrame) -> DataFrame:
    """(host, n_labelled, bad_share, bad_share_sd) for outcomes (host, domain, suffix, bad).

    ``bad`` is 1, 0 or null (not labelled). Hosts without a labelled page take
    their domain's expectation. Every step after the first count works on one row
    per host.
    """
    # Every level reads this table several times.
    hosts = materialize(outcomes.groupBy(*LEVELS).agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    overall = hosts.agg(F.try_divide(F.sum("bad") + F.lit(0.5), F.sum("n") + F.lit(1.0)).alias("mean"))
    parent = None
    for depth, level in enumerate(LEVELS):
        keys = list(LEVELS[:depth + 1])
        units = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if parent is None:
            units = units.crossJoin(F.broadcast(overall.withColumnRenamed("mean", "prior")))
        else:
            units = units.join(parent, keys[:-1])
        units = units.crossJoin(F.broadcast(_prior_weight(units)))
        mean = (F.col("bad") + F.col("weight") * F.col("prior")) / (F.col("n") + F.col("weight"))
        units = units.withColumn("mean", mean)
        parent = units.select(*keys, F.col("mean").alias("prior"))
    size = F.col("n") + F.col("weight")
    return units.select("host", F.col("n").alias("n_labelled"), F.col("mean").alias("bad_share"),
                        F.sqrt(F.col("mean") * (1 - F.col("mean")) / (size + 1)).alias("bad_share_sd"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]],
               max_bad_share: float = 0.5, certainty: float = 1.645) -> DataFrame:
    """One row per page: (page_id, host, path, rule, verdict, n_labelled, bad_share, bad_share_floor).

    ``labels`` holds (page_id, bad) for judged pages, bad being 1 or 0; a page with
    several labels counts as bad if one says so. ``verdict`` is ``allow`` or
    ``block``: the longest fitting rule's, else ``block`` where the posterior bad
    share less ``certainty`` standard deviations exceeds ``max_bad_share``. Pages
    without a usable url share the empty host. Repeated rows give repeated rows.
    """
    seen = with_address(pages.select("page_id", "url"))
    known = (labels.where("page_id is not null").groupBy("page_id").agg(F.max("bad").alias("bad")))
    standing = host_posteriors(seen.join(known, "page_id", "left"))
    floor = F.col("bad_share") - certainty * F.col("bad_share_sd")
    judged = seen.join(standing, "host").withColumn("_rule", matching_rule(rules))
    return judged.select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(floor > max_bad_share, "block").otherwise("allow")).alias("verdict"),
        "n_labelled", "bad_share", F.greatest(floor, F.lit(0.0)).alias("bad_share_floor"))
