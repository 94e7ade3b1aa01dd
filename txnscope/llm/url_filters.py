"""URL filters: many pattern rules, of which each URL tries only a few.

A rule names a host, with all its subdomains, and the start of a path: ``example.net/en/``. A ``*`` in
the path stands for any characters, and a rule that starts with ``*/`` holds on every host. Each rule
is filed under the one of its literal tokens that the table's URLs contain least often. A URL's own
tokens then fetch the candidate rules, and regular expressions run for those alone.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = re.compile("[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    action: str
    pattern: str

    @property
    def any_host(self) -> bool:
        return self.pattern.startswith("*")

    def regex(self) -> str:
        """Matches from the start of a lower-cased host followed by its path."""
        host, slash, path = self.pattern.partition("/")
        start = "[^/]*" if self.any_host else r"(?:[^/]*\.)?" + re.escape(host)
        return start + "[^\0]*?".join(map(re.escape, (slash + path).split("*")))

    def tokens(self) -> set[str]:
        """Literal tokens that every matching URL has whole: the last one of an open-ended path may go on."""
        literal = self.pattern.lower()
        return {m[0] for m in TOKEN.finditer(literal) if m.end() < len(literal) and "*" not in (literal[m.end()], literal[m.start() - 1 : m.start()])}


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Give every row its host, path, the pattern of the deciding rule and the verdict.

    Of the rules that fit, one with a host goes before one for any host, then the longest pattern wins,
    then the first listed. Without a fitting rule ``rule`` is null and the verdict is ``otherwise``. A null
    URL, or one without ``://``, has an empty host and path and fits no rule. Repeated rows are judged
    alike, other columns are not read, and an empty table gives an empty result. ``rules`` is the
    caller's configuration and is sent to every task.
    """
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    filed = file_by_rarest_token(rules, token_counts(urls, rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        compiled = [re.compile(rule.regex()) for rule in rules]
        preferred = sorted(range(len(rules)), key=lambda k: (rules[k].any_host, -len(rules[k].pattern), k))
        rank = {k: place for place, k in enumerate(preferred)}

        def deciding(subject: str) -> tuple[str | None, str]:
            candidates = {k for token in {"", *TOKEN.findall(subject.lower())} for k in filed.get(token, ())}
            for k in sorted(candidates, key=rank.__getitem__):
                if compiled[k].match(subject):
                    return rules[k].pattern, rules[k].action
            return None, otherwise

        for host, path in batches:
            yield pd.DataFrame([deciding(h + p) for h, p in zip(host, path, strict=True)], columns=["rule", "verdict"])

    return urls.withColumn("judged", judge("host", "path")).select(id_col, "host", "path", "judged.rule", "judged.verdict")


def token_counts(urls: DataFrame, rules: list[UrlRule]) -> dict[str, int]:
    """In how many URLs each literal token of the rules occurs; one number per token reaches the driver."""
    literal = sorted(set().union(*[rule.tokens() for rule in rules]))
    if not literal:
        return {}
    found = F.array_intersect(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"), F.lit(literal))
    counted = urls.select(F.explode(found).alias("token")).groupBy("token").count()
    return dict.fromkeys(literal, 0) | {token: n for token, n in counted.collect()}


def file_by_rarest_token(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[int]]:
    """Rule positions by rarest token; rules without a literal token stand under the empty one, which every URL tries."""
    filed = defaultdict(list)
    for k, rule in enumerate(rules):
        filed[min(rule.tokens(), key=lambda token: (counts[token], token), default="")].append(k)
    return dict(filed)
