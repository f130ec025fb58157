"""Find secrets with a trigram index: few texts are searched for the rules that name fixed strings.

Every rule's pattern is turned into a Boolean query over trigrams that each
match must contain.  Texts are indexed a piece at a time (trigram to rows), the
posting lists are combined by the query, and only the rows that remain are
searched with the pattern.  A rule without a mandatory trigram searches all.
"""

from __future__ import annotations

import functools
import itertools
import re
from dataclasses import dataclass
from re import _constants as node
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm.rolling import text_bytes
from forumtone.llm.stages import map_texts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, how long the match (or the group `value`) must be, and the group that is the secret, if not all."""

    kind: str
    pattern: str
    least: int = 0
    value: int = 0
    secret: int = 0


BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    # Starts at the first eyJ of a run of such characters; a later one in the same run could not do better.
    Rule("web_token", r"(?<![A-Za-z0-9_-])(?:(?!eyJ)[A-Za-z0-9_-])*+(eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+)", secret=1),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
#: Alternatives that are spelled out before a query is cut into parts.
MOST_SPELLINGS = 64

Query = list[frozenset[frozenset[str]]]


def _spellings(item) -> list[str] | None:
    """All texts that a part of a pattern can match, in lower case, if they are few."""
    kind, value = item
    if kind is node.LITERAL:
        return [chr(value).lower()]
    if kind is node.IN:
        if any(k not in (node.LITERAL, node.RANGE) for k, _ in value):
            return None
        codes = [range(v, v + 1) if k is node.LITERAL else range(v[0], v[1] + 1) for k, v in value]
        return sorted({chr(c).lower() for r in codes for c in r}) if sum(map(len, codes)) <= 8 else None
    if kind is node.SUBPATTERN:
        return _join([_spellings(x) for x in value[3]])
    if kind is node.BRANCH:
        each = [_join([_spellings(x) for x in branch]) for branch in value[1]]
        return None if None in each else sorted({x for one in each for x in one})
    if kind is node.MAX_REPEAT and value[1] <= 4:
        once = _join([_spellings(x) for x in value[2]])
        return None if once is None or len(once) ** value[1] > MOST_SPELLINGS else sorted({"".join(p) for n in range(value[0], value[1] + 1) for p in itertools.product(once, repeat=n)})
    return None


def _join(parts: list[list[str] | None]) -> list[str] | None:
    out = [""]
    for part in parts:
        if part is None or len(out) * len(part) > MOST_SPELLINGS:
            return None
        out = [a + b for a in out for b in part]
    return out


def trigram_query(pattern: str) -> Query:
    """What every match of `pattern` must contain: of each set of alternatives, all trigrams of one.

    Letters count in lower case.  An empty query means that any text may match.
    """
    query: Query = []

    def settle(texts: list[str]) -> None:
        each = frozenset(frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts)
        if frozenset() not in each:
            query.append(each)

    def walk(items) -> None:
        run = [""]
        for item in items:
            now = _spellings(item)
            if now is not None and len(run) * len(now) <= MOST_SPELLINGS:
                run = [a + b for a in run for b in now]
                continue
            settle(run)
            run = now if now is not None else [""]
            if now is None and item[0] is node.SUBPATTERN:
                walk(item[1][3])
            elif now is None and item[0] is node.MAX_REPEAT and item[1][0]:
                walk(item[1][2])
        settle(run)

    walk(_parser.parse(pattern))
    return query


def _code(trigram: str) -> int:
    a, b, c = trigram.encode("ascii")
    return a << 16 | b << 8 | c


@functools.lru_cache(maxsize=8)
def _wanted(trigrams: frozenset[str]) -> np.ndarray:
    """For each of the 2**24 trigrams of bytes, its number among `trigrams`, from 1, or 0."""
    table = np.zeros(1 << 24, np.min_scalar_type(len(trigrams)))
    table[[_code(t) for t in sorted(trigrams)]] = np.arange(1, len(trigrams) + 1)
    return table


def postings(raw: np.ndarray, offsets: np.ndarray, trigrams: frozenset[str]) -> dict[str, np.ndarray]:
    """For each of `trigrams`, the rows that contain it, in either case; a row is raw[offsets[i]:offsets[i + 1]]."""
    low = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint32)
    codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
    found = _wanted(trigrams)[codes]
    at = np.flatnonzero(found)
    rows = np.searchsorted(offsets, at, "right") - 1
    return {t: np.unique(rows[found[at] == i]) for i, t in enumerate(sorted(trigrams), 1)}


def candidates(query: Query, index: dict[str, np.ndarray], rows: int) -> np.ndarray:
    """Rows whose posting lists meet the query."""
    left = np.arange(rows)
    for alternatives in query:
        each = [functools.reduce(np.intersect1d, [index[t] for t in sorted(a)]) for a in alternatives]
        left = np.intersect1d(left, np.concatenate(each))
    return left


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets in each text: one row (id, found) per row of `docs`.

    `found` lists kind, start and end of every match, by start and then in the
    order of `rules`; positions are code points, the end exclusive.  For each
    rule, matches are taken from left to right without overlap, and those that
    are too short are left out.  Null and empty texts have an empty list; ids
    are passed on as they are, null or repeated.
    """
    searches = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
    trigrams = frozenset(t for _, _, query in searches for each in query for one in each for t in one)

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw, offsets = text_bytes(batch.column(1))
        index = postings(raw, offsets, trigrams) if len(raw) > 2 else dict.fromkeys(trigrams, np.zeros(0, np.int64))
        texts = batch.column(1).to_pylist()
        found: list[list] = [[] for _ in texts]
        for place, (rule, pattern, query) in enumerate(searches):
            for row in candidates(query, index, len(texts)).tolist():
                for m in pattern.finditer(texts[row] or ""):
                    if m.end(rule.value) - m.start(rule.value) >= rule.least:
                        found[row].append((m.start(rule.secret), place, m.end(rule.secret)))
        spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.record_batch([batch.column(0), pa.array(spans, kind)], ["id", "found"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, search, f"id {kind}, found array<struct<kind:string,start:bigint,end:bigint>>").withColumnRenamed("id", id)
