"""Allow or block URLs by pattern rules, each looked up under its rarest token.

Patterns are matched against host and path together. ``||`` at the start stands for a host and
all its subdomains, ``*`` for anything, and a pattern without ``||`` may match anywhere. A token is
a run of letters and digits that a matching URL must contain as a whole. Each rule is indexed by
the one of its tokens that the fewest URLs have; a URL's own tokens then fetch the few rules whose
regular expressions are run on it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.text import ascii_lower, or_empty, sized_broadcast

_TOKEN = re.compile(r"[A-Za-z0-9]+")


class Rule(NamedTuple):
    """A rule of higher priority wins over all of lower priority, then the longer pattern wins."""

    pattern: str
    verdict: str
    priority: int = 0

    def rank(self) -> tuple:
        return -self.priority, -len(self.pattern), self

    def regex(self) -> re.Pattern[str]:
        body = ".*".join(map(re.escape, self.pattern.removeprefix("||").split("*")))
        return re.compile((r"(?:[^/]*\.)?" if self.pattern.startswith("||") else ".*") + body, re.DOTALL)

    def tokens(self) -> list[str]:
        """Tokens that end and begin inside the pattern, so no longer run of a URL can stand for them."""
        text = self.pattern.removeprefix("||")
        anchored = self.pattern.startswith("||")
        return [
            m[0]
            for m in _TOKEN.finditer(text)
            if (text[m.start() - 1] != "*" if m.start() else anchored) and m.end() < len(text) and text[m.end()] != "*"
        ]


#: Pages that hold no prose on any site.
COMMON_RULES = [
    Rule("/cgi-bin/", "block"),
    Rule("/wp-admin/", "block"),
    Rule("/wp-login.php", "block"),
    Rule("||doubleclick.net/", "block"),
    Rule("||googlesyndication.com/", "block"),
]


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(or_empty(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return or_empty(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1))


def index(rules: Iterable[Rule], frequency: dict[str, int]) -> dict[str, list[tuple[re.Pattern[str], Rule]]]:
    """Rules by their rarest token; rules without a token are under ''."""
    found = defaultdict(list)
    for rule in set(rules):
        found[min(rule.tokens(), key=lambda t: (frequency.get(t, 0), t), default="")].append((rule.regex(), rule))
    return dict(found)


def judge(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, host, path, pattern, verdict.

    Of the matching rules the first by :meth:`Rule.rank` decides;
    without one ``pattern`` is null and the page is allowed. Null and malformed URLs have an empty
    host and path. Repeated rows are judged each; an empty table gives no rows; other columns are
    ignored. The rules are sent to every task, so they should be a list that one machine holds.
    """
    urls = pages.select(
        F.col(id_column).alias("id"), host(F.col(url_column)).alias("host"), path(F.col(url_column)).alias("path")
    )
    spark = pages.sparkSession
    known = spark.createDataFrame(sorted({(t,) for r in rules for t in r.tokens()}), "token string")
    seen = urls.select(
        F.explode(F.array_distinct(F.split(F.concat("host", "path"), "[^A-Za-z0-9]+"))).alias("token")
    ).join(sized_broadcast(known), "token", "left_semi")
    frequency = {r.token: r["count"] for r in seen.groupBy("token").count().collect()}
    table = spark.sparkContext.broadcast((rules, frequency))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_token = index(*table.value)
        for batch in batches:
            patterns, verdicts = [], []
            for name, rest in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                address = name + rest
                candidates = [x for t in {"", *_TOKEN.findall(address)} for x in by_token.get(t, ())]
                fitting = [rule for regex, rule in candidates if regex.match(address)]
                best = min(fitting, key=Rule.rank, default=Rule(None, "allow"))
                patterns.append(best.pattern)
                verdicts.append(best.verdict)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "host", "path")), pa.array(patterns, pa.string()), pa.array(verdicts, pa.string())],
                names=["id", "host", "path", "pattern", "verdict"],
            )

    kind = urls.schema["id"].dataType.simpleString()
    return urls.mapInArrow(run, f"id {kind}, host string, path string, pattern string, verdict string").withColumnRenamed(
        "id", id_column
    )
