"""URL verdicts: listed rules first, and for all other URLs a logistic regression.

The regression sees hashed character n-grams of host and path.  It is trained
on a small labelled table; ``LABELLED`` is the one that comes with the library.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.llm.shipping import ship
from sitecat.llm.words import byte_sums, mix, text_slices

RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]

#: Invented URLs of sites worth reading (0) and of gambling, pills, adult, advertising and link-farm sites (1).
LABELLED = [
    (f"https://{host}.{ending}/{path}", bad)
    for bad, hosts, paths in (
        (0, "news library wiki school blog.garden museum history kitchen weather research dialogue orchestra northern harbour thistle m.gardener www.teacher".split(), ["en/12", "de/305.html", "articles/2021/report", "", "fr/77", "es/9"]),
        (1, "casino-king free-bets best-bets poker-win cheap-pills pills-online adult-videos www.adult-x xxx-cams ads-server ad-track track-click spam-links link-farm win-casino free-pills".split(), ["en/12", "de/305.html", "offers/free", "", "fr/77", "es/9"]),
    )
    for ending in ("example", "example.com", "example.org", "example.net")
    for host in hosts
    for path in paths
]

SIZES = (3, 4, 5)
WIDTH = 1 << 16
BLOCK_FROM = 0.6


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path).  Null and URLs without "://" have both empty."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), upper, lower), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, its verdict) of the longest rule that fits; both null if none does.

    A rule names a host, which stands for its subdomains too, and the start of a path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, action in sorted(rules, key=lambda r: len(r[0])):  # later ones are asked first
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) of every n-gram of every text."""
    docs, features = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, data, offsets in text_slices(column):
        sums, down = byte_sums(data)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for size in SIZES:
            at = np.flatnonzero(doc[: len(doc) - size + 1] == doc[size - 1 :]) if len(doc) >= size else np.zeros(0, np.int64)
            docs.append(doc[at] + first)
            features.append((mix((sums[at + size] - sums[at]) * down[at] + np.uint64(size)) % np.uint64(WIDTH)).astype(np.int64))
    return np.concatenate(docs), np.concatenate(features)


class UrlModel:
    """Logistic regression on the share of each hashed n-gram in "host/path"."""

    def __init__(self, urls: list[str], bad: list[int], steps: int = 300, rate: float = 2.0, decay: float = 1e-5) -> None:
        self.weights, self.bias = np.zeros(WIDTH), 0.0
        y = np.array(bad, float)
        column = pa.array(urls, pa.string())
        docs, features = _grams(column)
        scale = 1 / np.sqrt(np.maximum(1, np.bincount(docs, minlength=len(y))))
        for _ in range(steps):
            z = np.bincount(docs, self.weights[features], len(y)) * scale + self.bias
            error = (1 / (1 + np.exp(-z)) - y) / max(1, len(y))
            self.weights -= rate * (np.bincount(features, (error * scale)[docs], WIDTH) + decay * self.weights)
            self.bias -= rate * error.sum()
        self.weights = self.weights.astype(np.float32)

    def score(self, column: pa.Array) -> np.ndarray:
        docs, features = _grams(column)
        scale = 1 / np.sqrt(np.maximum(1, np.bincount(docs, minlength=len(column))))
        return 1 / (1 + np.exp(-(np.bincount(docs, self.weights[features], len(column)) * scale + self.bias)))


def host_and_path(url: str) -> str:
    """The text that the model sees."""
    rest = url.partition("://")[2]
    host = rest.split("/")[0]
    return "." + host.lower() + rest[len(host) :]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None, labelled: list[tuple[str, int]] | None = None, url_col: str = "url") -> DataFrame:
    """Add host, path, rule, url_score (0 to 1, higher: worse) and verdict ("allow" or "block").

    Existing columns of those names are replaced.  A null URL or one without
    "://" has an empty host and path, fits no rule and is allowed by default.
    """
    ship(pages.sparkSession)
    table = LABELLED if labelled is None else labelled
    model = UrlModel([host_and_path(url) for url, _ in table], [bad for _, bad in table])

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    host, path = url_parts(F.col(url_col).cast("string"))
    parted = pages.withColumns({"host": host, "path": path})
    rule, said = matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    judged = parted.withColumns({"rule": rule, "url_score": score(F.concat(F.lit("."), "host", "path"))})
    learned = F.when((F.col("host") != "") & (F.col("url_score") >= BLOCK_FROM), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(said, learned))
