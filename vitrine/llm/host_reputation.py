"""Which pages to take, judged by fixed rules and by the reputation of their hosts.

A host's share of bad pages is estimated from labelled pages. Few pages say
little, so each estimate is shrunk by a beta-binomial prior towards that of
the registered domain, which is shrunk towards that of the public suffix, and
this towards all pages. How strongly follows from how much hosts, domains and
suffixes really differ. A host is blocked only if even the lower bound of its
share is high. All steps are DataFrame aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import stored

#: (host, path) -> verdict. A rule also covers subdomains; the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Public suffixes of two labels; all others have one.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.in", "co.nz", "co.za", "com.mx")
#: A host is blocked if its share of bad pages is above this ...
MOST_BAD = 0.3
#: ... by so many standard deviations of the estimate.
CERTAINTY = 1.64
#: Shorter lines stand in many texts and tell none from another.
LEAST_LINE = 40
#: Character references that prose holds; the ampersand comes last, so that nothing is decoded twice.
CHARACTER_NAMES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&#x27;": "'", "&nbsp;": " ", "&amp;": "&"}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """After ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule(host_name: Column, path_name: Column) -> Column:
    """The longest of ``RULES`` that fits, or null."""
    fitting = []
    for text in sorted(RULES, key=len, reverse=True):
        name, _, rest = text.partition("/")
        covered = (host_name == name) | host_name.endswith(f".{name}")
        fitting.append(F.when(covered & path_name.startswith(f"/{rest}"), F.lit(text)))
    return F.coalesce(*fitting)


def suffix(host_name: Column) -> Column:
    plain = F.regexp_replace(host_name, r"^.*@|:[0-9]*$", "")
    two = F.substring_index(plain, ".", -2)
    return F.when(two.isin(*LONG_SUFFIXES), two).otherwise(F.substring_index(plain, ".", -1))


def registered_domain(host_name: Column) -> Column:
    plain = F.regexp_replace(host_name, r"^.*@|:[0-9]*$", "")
    labels = F.when(F.substring_index(plain, ".", -2).isin(*LONG_SUFFIXES), F.substring_index(plain, ".", -3))
    return F.coalesce(labels, F.substring_index(plain, ".", -2))


def longest_line(text: Column) -> Column:
    """Hash of the longest line of a text, by which copies of it are known again; null if no line has ``LEAST_LINE`` characters."""
    lines = F.transform(F.split(text, r"[\n\r]+"), lambda line: F.trim(line))
    longest = F.array_max(F.transform(lines, lambda line: F.struct(F.length(line).alias("n"), line.alias("line"))))
    return F.when(longest["n"] >= LEAST_LINE, F.xxhash64(longest["line"]))


def page_lines(html: Column) -> Column:
    """The text of a page, a line for whatever stands between two tags."""
    text = F.regexp_replace(html, r"(?s)<(script|style)[^>]*>.*?</\1>|<[^>]*>", "\n")
    for name, sign in CHARACTER_NAMES.items():
        text = F.replace(text, F.lit(name), F.lit(sign))
    return text


def outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``host``, ``pages`` and ``bad`` from the pages (host, html) that carry a labelled document.

    A page carries a document if their longest lines are equal. It is bad if
    most of the labels of that text say low quality or toxic. Pages are counted
    by host and text before they meet the labels, so a text that stands on very
    many pages is one row for each host.
    """
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    known = F.col("quality").isNotNull() | F.col("toxic").isNotNull()
    texts = documents.select("doc_id", longest_line(F.col("text")).alias("line")).where("line is not null")
    judged = texts.join(labels.where(known).select("doc_id", bad.cast("int").alias("bad")), "doc_id").groupBy("line").agg(F.avg("bad").alias("bad"))
    counted = pages.select("host", longest_line(page_lines(F.col("html"))).alias("line")).where("line is not null").groupBy("host", "line").agg(F.count("*").alias("pages"))
    met = counted.join(judged, "line")
    return met.groupBy("host").agg(F.sum("pages").alias("pages"), F.sum(F.when(F.col("bad") > 0.5, F.col("pages")).otherwise(0)).alias("bad"))


def _prior_strength(groups: DataFrame) -> float:
    """Pages that the prior of a level counts for, by the method of moments over its groups (``pages``, ``bad``)."""
    pages, bad = F.col("pages").cast("double"), F.col("bad").cast("double")
    s = groups.agg(F.count("*").alias("groups"), F.sum(pages).alias("n"), F.sum(bad).alias("bad"), F.sum(pages * pages).alias("squares"), F.sum(bad * bad / pages).alias("spread")).first()
    if not s.n or not 0 < s.bad < s.n or s.groups < 2:
        return 1e4
    share = s.bad / s.n
    by_chance = s.groups - 1
    alike = ((s.spread - s.n * share * share) / (share * (1 - share)) - by_chance) / max(s.n - s.squares / s.n - by_chance, 1e-9)
    return 1 / min(max(alike, 1e-4), 0.9) - 1


def reputation(counts: DataFrame) -> DataFrame:
    """``host``, ``pages``, ``bad_share`` and ``lower_bound`` for every host, from its counts of labelled pages (host, pages, bad).

    The counts are stored, so that the pages themselves are read once.
    """
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    hosts = stored(counts, "hosts")
    hosts = hosts.withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", suffix(F.col("host")))
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    share = F.lit((total.bad or 0) / total.pages if total.pages else 0.0)
    for_suffix, for_domain, for_host = map(_prior_strength, (suffixes, domains, hosts))
    suffixes = suffixes.select("suffix", ((F.col("bad") + for_suffix * share) / (F.col("pages") + for_suffix)).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select("domain", ((F.col("bad") + for_domain * F.col("suffix_share")) / (F.col("pages") + for_domain)).alias("domain_share"))
    weight = F.col("pages") + for_host
    judged = hosts.join(domains, "domain").withColumn("bad_share", (F.col("bad") + for_host * F.col("domain_share")) / weight)
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (weight + 1))
    return judged.select("host", "pages", "bad_share", F.greatest(F.lit(0.0), F.col("bad_share") - CERTAINTY * deviation).alias("lower_bound"))


def judged_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_share`` for every row of ``pages``.

    The rule decides where one fits, else the host's reputation. That rests on
    the ``labels`` (doc_id, quality, toxic) of those ``documents`` (doc_id, text)
    that stand on its pages; a host without any is allowed.
    """
    named = pages.select(F.col(key), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    known = reputation(outcomes(pages.select(host(F.col(url)).alias("host"), F.col(html).alias("html")), documents, labels))
    fitting = rule(F.col("host"), F.col("path"))
    by_rule = F.create_map(*[F.lit(x) for pair in RULES.items() for x in pair])
    by_host = F.when(F.col("lower_bound") > MOST_BAD, "block").otherwise("allow")
    return named.join(known, "host", "left").withColumn("rule", fitting).select(
        key, "host", "path", "rule", F.coalesce(by_rule[F.col("rule")], by_host).alias("verdict"), "bad_share"
    )
