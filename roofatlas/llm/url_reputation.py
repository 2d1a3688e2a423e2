"""URL filter by rules and by the reputation of hosts.

Pages with a known outcome (bad or not) are counted by host. A host with few
pages says little by itself, so its share of bad pages is drawn towards that of
its registered domain, the domain's towards that of its suffix, and the suffix's
towards the share of all pages. Each level is a beta-binomial model whose prior
strength is told by how much the groups of that level differ from their parents
beyond chance. A host is blocked if even the lower bound of its posterior is
above ``MOST_BAD``.

Rules come first. A rule names a host, which covers its subdomains, and how the
path begins; the longest rule that fits decides.

Defined results: a url that is null or has no ``://`` has an empty host and path
and is judged with all others of that kind. Null outcomes are not counted. A
host without outcomes has the reputation of its domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.llm import tables
from roofatlas.session import materialize

#: Host, start of the path, verdict.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Share of bad pages that a host may have.
MOST_BAD = 0.2
#: Standard deviations from the posterior mean to its bound.
BOUND = 1.64
#: Second-level labels that belong to a suffix such as co.uk.
SECOND_LEVEL = "ac|co|com|edu|gov|net|org"
#: Limits of a prior's strength, in pages.
WEAKEST, STRONGEST = 1.0, 10_000.0
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Between the first :// and the path; only A to Z are lower-cased."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL, 1), capitals, capitals.lower())


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL, 2)


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and the label before it."""
    return F.coalesce(F.nullif(F.regexp_extract(host, rf"([^.]+\.(?:(?:{SECOND_LEVEL})\.[a-z]{{2}}|[^.]+))$", 1), F.lit("")), host)


def suffix_of(domain: Column) -> Column:
    return F.regexp_replace(domain, r"^[^.]*\.", "")


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, or null."""
    fits = []
    for name, begin, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        test = ((host == name) | host.endswith(f".{name}")) & path.startswith(begin)
        fits.append(F.when(test, F.struct(F.lit(name + begin).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def shrunk(groups: DataFrame) -> Column:
    """Prior strength of a level, from ``pages``, ``bad`` and the parent's share ``prior``.

    By the method of moments: the squared differences from the parents, less
    what chance alone explains, give the correlation of pages within a group.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    apart = F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) - F.col("pages") * chance)
    pairs = F.sum(F.col("pages") * (F.col("pages") - 1) * chance)
    within = groups.agg((apart / F.nullif(pairs, F.lit(0.0))).alias("r")).first()[0]  # one row
    strength = STRONGEST if within is None or within <= 0 else 1 / within - 1
    return F.lit(float(min(STRONGEST, max(WEAKEST, strength))))


def reputations(outcomes: DataFrame) -> DataFrame:
    """``host`` with its posterior share of bad pages and that share's lower bound.

    ``outcomes`` has ``host`` and a boolean ``bad``.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").cast("double").alias("pages"), F.sum(F.coalesce(F.col("bad").cast("double"), F.lit(0.0))).alias("bad"))
    hosts = materialize(hosts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("domain"))))
    total = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    prior = F.lit((total[0] or 0.0) / total[1] if total[1] else 0.0)
    parent, strength = None, None
    for level in ("suffix", "domain", "host"):
        keys = {"suffix": ["suffix"], "domain": ["domain", "suffix"], "host": ["host", "domain"]}[level]
        groups = hosts.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        groups = groups.withColumn("prior", prior) if parent is None else groups.join(parent, keys[1])
        strength = shrunk(groups)
        share = (F.col("bad") + strength * F.col("prior")) / (F.col("pages") + strength)
        parent = groups.select(level, share.alias("prior"), F.col("pages").alias("_pages")) if level == "host" else groups.select(level, share.alias("prior"))
    spread = F.sqrt(F.col("prior") * (1 - F.col("prior")) / (F.col("_pages") + strength + 1))
    return parent.select("host", F.col("prior").alias("bad_share"), F.greatest(F.lit(0.0), F.col("prior") - BOUND * spread).alias("bad_share_bound"))


def judge(pages: DataFrame, most_bad: float = MOST_BAD) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation.

    ``pages`` has ``page_id``, ``url`` and a boolean outcome ``bad``.
    """
    split = materialize(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "bad"))
    ruled = split.withColumn("fit", rule_for(F.col("host"), F.col("path")))
    method = F.when(F.col("bad_share_bound") > most_bad, "block").otherwise("allow")
    return ruled.join(reputations(split), "host").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", method).alias("verdict"), "bad_share", "bad_share_bound"
    )


def looks_bad(html: Column) -> Column:
    """Outcome of a page from its text; null if the page shows none.

    Bad are texts in which one word in five ends in a run of symbols or is all
    symbols, as between the cells of a table, or one in ten is said again at once.
    """
    text = F.regexp_replace(html, r"(?s)<(script|style).*?</\1>|<!--.*?-->|<[^>]*>", " ")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    words = count(r"\S+")
    runs, cells = count(r"[*#%$&!]{2,}(?:\s|$)"), count(r"(?<!\S)[^\p{L}\p{M}\p{N}\s]++(?!\S)")
    again = count(r"(?<!\S)(\S++)\s++(?=\1(?!\S))")
    return F.when(words > 0, (runs * 5 >= words) | (cells * 5 >= words) | (again * 10 >= words))


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page's verdict, by rule or by its host's reputation."""
    return judge(tables.read(spark, base, "pages").withColumn("bad", looks_bad(F.col("html"))))
