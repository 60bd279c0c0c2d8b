"""Judge URLs by rules and by a weighted vocabulary.

A rule names a host, which also stands for its subdomains, and the beginning of
a path; the longest rule that fits decides.  Other URLs are searched once for
all terms by an Aho-Corasick automaton.  One strict term blocks a URL; soft
terms block it only together.  A term counts where a whole word of the URL
begins and ends with it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import ship_library
from rillet.sources import read_table

# Words that mark a URL as unwanted by themselves.
STRICT = ("casino", "casinos", "porn", "porno", "xxx", "escort", "escorts", "viagra", "cialis", "warez", "phishing",
          "sportsbook", "hentai", "camgirls", "ads-track", "adserver", "doubleclick")
# Words that do so only together.
SOFT = ("free", "cheap", "win", "bonus", "bet", "bets", "betting", "poker", "slots", "jackpot", "pills", "pharmacy",
        "pharma", "meds", "drugs", "adult", "sex", "sexy", "nude", "dating", "loan", "loans", "payday", "credit",
        "crack", "keygen", "torrent", "download", "ads", "ad", "track", "tracker", "tracking", "click", "banner",
        "popup", "replica", "discount", "deal", "deals")
SOFT_HITS = 2

#: ``(verdict, host, beginning of the path)``
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, letters, letters.lower()), F.lit(""))


def path(url: Column | str) -> Column:
    """What follows the host, up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def judge(automaton: ahocorasick.Automaton, url: str | None, soft_hits: int) -> str:
    """``block`` for one strict term or ``soft_hits`` distinct soft ones, else ``allow``."""
    text = unquote(url or "").lower()
    if not text or not len(automaton):
        return "allow"
    soft = set()
    for end, (term, is_strict) in automaton.iter(text):
        start = end - len(term) + 1
        if (start and text[start - 1].isalnum()) or text[end + 1:end + 2].isalnum():
            continue
        if is_strict:
            return "block"
        soft.add(term)
    return "block" if len(soft) >= soft_hits else "allow"


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, strict: Sequence[str] = STRICT,
               soft: Sequence[str] = SOFT, soft_hits: int = SOFT_HITS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rule`` is the host and path of the rule that decided, or null where the
    vocabulary did.  A null URL, or one without ``://``, has an empty host and
    path; no rule fits it.  An empty or null URL is allowed.  Input columns of these
    names are replaced.  Every row is judged for itself.
    """
    ship_library(pages.sparkSession)

    @F.pandas_udf("string")
    def by_terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(strict, soft)
        for batch in batches:
            yield pd.Series([judge(automaton, url, soft_hits) for url in batch], dtype="object")

    longest_first = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    fits = [((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p)
            for _, h, p in longest_first]
    rule = F.coalesce(*[F.when(fit, F.lit(h + p)) for fit, (_, h, p) in zip(fits, longest_first)],
                      F.lit(None).cast("string"))
    ruled = F.coalesce(*[F.when(F.col("rule") == h + p, F.lit(v)) for v, h, p in longest_first],
                       F.lit(None).cast("string"))
    return (pages.withColumns({"host": host("url"), "path": path("url"), "_terms": by_terms("url")})
            .withColumn("rule", rule).withColumn("verdict", F.coalesce(ruled, "_terms")).drop("_terms"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every URL of the table ``pages``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
