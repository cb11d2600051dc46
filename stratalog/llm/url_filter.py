"""Judge URLs by host rules and by a weighted vocabulary."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Points of different terms that together reject a URL. A strict term has as many, a soft one fewer.
REJECT_AT = 100

#: Terms that a vocabulary may have at most; every task holds them all.
MOST_TERMS = 1_000_000

#: The vocabulary used by default, as a table of ``term`` and ``points``.
DEFAULT_TERMS = Path(__file__).with_name("url_terms.csv")

_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    found = _URL.search(url) if url else None
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def rules_by_host(rules: Iterable[str]) -> dict[str, list[str]]:
    """Rules like ``example.com/de/`` under their host."""
    hosts: dict[str, list[str]] = {}
    for rule in rules:
        hosts.setdefault(rule.partition("/")[0], []).append(rule)
    return hosts


def matching_rule(host: str, path: str, hosts: Mapping[str, Sequence[str]]) -> str | None:
    """The longest rule that fits: its host is the URL's or a parent of it, its path starts the URL's."""
    fitting = []
    while host:
        fitting += [rule for rule in hosts.get(host, ()) if path.startswith(rule[len(host):])]
        host = host.partition(".")[2]
    return max(fitting, key=len, default=None)


def default_terms(path: str | Path = DEFAULT_TERMS) -> dict[str, int]:
    """Terms and their points from a CSV file on this machine."""
    with open(path, encoding="utf-8", newline="") as rows:
        return {row["term"]: int(row["points"]) for row in csv.DictReader(rows)}


def terms_of(vocabulary: DataFrame) -> dict[str, int]:
    """Terms and their points from a table of ``term, points``, lower-cased; the highest points of a term count.

    Null or empty terms, and those without positive points, are left out. Every task gets the
    whole vocabulary, so one of more than ``MOST_TERMS`` is refused.
    """
    rows = (vocabulary.select(F.translate("term", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("term"), "points")
            .where("term <> '' and points > 0").groupBy("term").agg(F.max("points").cast("int").alias("points"))
            .limit(MOST_TERMS + 1).collect())
    if len(rows) > MOST_TERMS:
        raise ValueError(f"a vocabulary has {MOST_TERMS} terms at most")
    return {r["term"]: r["points"] for r in rows}


def term_hits(url: str, automaton: ahocorasick.Automaton) -> dict[str, int]:
    """The different terms in a URL, with their points.

    A term counts only between boundaries: no letter or digit stands next to it.
    """
    text, hits = url.translate(_UPPER), {}
    for end, (term, points) in automaton.iter(text):
        start = end - len(term) + 1
        if (start == 0 or not text[start - 1].isalnum()) and (end + 1 == len(text) or not text[end + 1].isalnum()):
            hits[term] = points
    return hits


def judge_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str], terms: Mapping[str, int] | None = None) -> DataFrame:
    """Allow or block every URL of ``pages`` (``page_id``, ``url``).

    ``block`` and ``allow`` hold rules like ``example.com/de/``: a host with its
    subdomains, and the start of a path. The longest rule that fits decides. Where
    none fits, the vocabulary does: ``terms`` gives the points of each term, and a URL
    whose different terms have ``REJECT_AT`` points together is blocked. So one strict
    term (100 points) is enough, or several soft ones. By default the terms are those of
    ``url_terms.csv``; :func:`terms_of` takes them from a table. One pass of an
    Aho-Corasick automaton finds all terms, however many there are.

    Returns ``page_id, host, path, rule, verdict, strict_hits, soft_hits``, one row
    a page. ``rule`` is null if none fits. A null URL, or one without ``://``, has an
    empty host and path; the vocabulary judges its text (null: allowed). Repeated pages
    are judged alike, and an empty table gives an empty result.
    """
    rules = {**dict.fromkeys(allow, "allow"), **dict.fromkeys(block, "block")}
    hosts = rules_by_host(rules)
    terms = default_terms() if terms is None else dict(terms)

    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, points in terms.items():
            automaton.add_word(term, (term, points))
        automaton.make_automaton()
        for batch in urls:
            rows = []
            for url in batch:
                url = url if isinstance(url, str) else ""
                host, path = host_and_path(url)
                rule = matching_rule(host, path, hosts)
                hits = term_hits(url, automaton).values() if terms else ()
                strict = sum(points >= REJECT_AT for points in hits)
                listed = "block" if sum(hits) >= REJECT_AT else "allow"
                rows.append((host, path, rule, rules.get(rule, listed), strict, len(hits) - strict))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "strict_hits", "soft_hits"])

    judged = F.pandas_udf(judge, "host string, path string, rule string, verdict string, "
                                 "strict_hits int, soft_hits int")
    return pages.select("page_id", judged(F.col("url")).alias("_judged")).select("page_id", "_judged.*")
