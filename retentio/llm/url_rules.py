"""URL filters: pattern rules found through their rarest literal word.

A rule is a host and the start of a path; ``*`` stands for any characters.  It fits
that host and its subdomains.  Each rule is filed under the one of its whole words
that the fewest URLs contain.  A URL's own words then fetch the few rules that can
fit, and only their regular expressions run.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile("[0-9A-Za-z]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """A pattern such as ``example.org/es/`` with its verdict; a higher rank goes first, then the longer pattern."""

    pattern: str
    verdict: str
    rank: int = 0

    def regex(self) -> re.Pattern:
        return re.compile(r"(?:[^/]*\.)?" + ".*".join(map(re.escape, self.pattern.split("*"))), re.DOTALL)

    def words(self) -> set[str]:
        """Words that any fitting URL holds whole: those with a sign or the host's start on each side."""
        return {m[0] for m in WORD.finditer(self.pattern)
                if m.end() < len(self.pattern) and "*" not in self.pattern[max(m.start() - 1, 0):m.end() + 1]}


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-cased host after the first ``://`` and the path after it; both empty without one."""
    rest = (url or "").partition("://")[2]
    cut = re.search(r"[/?#]", rest)
    host, rest = (rest[:cut.start()], rest[cut.start():]) if cut else (rest, "")
    return host.translate(_LOWER), re.split(r"[?#]", rest, maxsplit=1)[0]


def word_counts(urls: DataFrame, url_col: str, words: set[str]) -> dict[str, int]:
    """In how many URLs each of ``words`` occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for url in batch.column("url").to_pylist():
                found.update(words.intersection(WORD.findall("".join(host_and_path(url)))))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()),
                                          "n": pa.array(found.values(), pa.int64())})

    counts = urls.select(urls[url_col].alias("url")).mapInArrow(run, "word string, n long")
    return {r["word"]: r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def judge(urls: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
          otherwise: str = "allow", most_rules: int = 200_000) -> DataFrame:
    """Per row: id, host, path, the pattern and rank of the rule that wins, and the verdict.

    URLs that no rule fits, null ones included, get the verdict ``otherwise``.
    Every task holds all rules, so more than ``most_rules`` are refused.
    """
    if len(rules) > most_rules:
        raise ValueError(f"{len(rules)} rules; at most {most_rules} fit a task")
    counts = word_counts(urls, url_col, set().union(*(r.words() for r in rules)))
    index: dict[str, list] = defaultdict(list)
    for rule in rules:
        rarest = min(rule.words(), key=lambda w: (counts.get(w, 0), w), default="")
        index[rarest].append((rule.rank, len(rule.pattern), rule.pattern, rule.verdict, rule.regex()))
    index = dict(index)
    id_type = urls.schema[id_col].dataType.simpleString()
    names = ["host", "path", "pattern", "rank", "verdict"]

    def decide(url: str | None) -> tuple:
        host, path = host_and_path(url)
        text = host + path
        fetched = (r for w in {"", *WORD.findall(text)} for r in index.get(w, ()))
        best = max((r[:4] for r in fetched if r[4].match(text)), default=None)
        return (host, path, best[2], best[0], best[3]) if best else (host, path, None, None, otherwise)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.string()]
        for batch in batches:
            columns = list(zip(*map(decide, batch.column("url").to_pylist()))) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns, kinds)], ["id", *names])

    return urls.select(urls[id_col].alias("id"), urls[url_col].alias("url")).mapInArrow(
        run, f"id {id_type}, host string, path string, pattern string, rank int, verdict string")
