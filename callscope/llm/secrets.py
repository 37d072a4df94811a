"""Find secrets in texts by regular expressions, guided by a trigram index.

Each rule's pattern is turned into a Boolean query over trigrams that any
match must contain.  The index maps the trigrams that occur in some query to
the documents holding them; a document is a candidate for a rule if it is in
all postings of one branch of the rule's query.  Only candidates are searched
with the pattern.  Patterns without mandatory trigrams search every text.
"""

from __future__ import annotations

import re._constants as op
import re._parser as regex_parser
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.staging import ascii_lower, keeps_underscored


class SecretRule(NamedTuple):
    """A pattern that Java and Python read alike; matches whose ``group`` has under ``min_chars`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Assignments to telling names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Formats of keys that services issue with a fixed prefix.
SERVICE_RULES = (
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)

RULES = BASE_RULES + SERVICE_RULES

_SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
# Branches that a query may have before it is weakened to what they share.
_MAX_BRANCHES = 64


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Lower-case trigrams that matches of ``pattern`` contain: all of at least one of the returned sets.

    An empty set among them means that some match needs no trigram, so the
    pattern must be tried on every text.
    """

    def literal(states, char):
        grown = set()
        for grams, run in states:
            run += char.lower()
            grown.add((grams | {run}, run[1:]) if len(run) == 3 else (grams, run))
        return grown

    def cut(states):
        return {(grams, "") for grams, _ in states}

    def follow(states, tokens):
        for code, value in tokens:
            if code is op.LITERAL:
                states = literal(states, chr(value))
            elif code is op.SUBPATTERN:
                states = follow(states, value[-1])
            elif code is op.BRANCH:
                states = set().union(*(follow(states, branch) for branch in value[1]))
            elif code is op.IN and len(value) <= 5 and all(c is op.LITERAL for c, _ in value):
                states = set().union(*(literal(states, chr(v)) for _, v in value))
            elif code in (op.MAX_REPEAT, op.MIN_REPEAT):
                least, most, item = value
                if (least, most) == (0, 1):
                    states = states | follow(states, item)
                else:
                    states = cut(follow(states, item) if least else states)
            elif code not in (op.AT, op.ASSERT, op.ASSERT_NOT):
                states = cut(states)
            if len(states) > _MAX_BRANCHES:
                states = {(frozenset.intersection(*(grams for grams, _ in states)), "")}
        return states

    branches = {grams for grams, _ in follow({(frozenset(), "")}, regex_parser.parse(pattern))}
    return {b for b in branches if not any(other < b for other in branches)}


def trigram_postings(docs: DataFrame, trigrams: Iterable[str], keys: Sequence[str], text: str) -> DataFrame:
    """The inverted index ``trigram, keys...``: which texts hold which of ``trigrams``, whatever the case."""
    low = ascii_lower(F.col(text))
    held = F.array_compact(F.array(*[F.when(F.contains("_low", F.lit(g)), F.lit(g)) for g in sorted(trigrams)]))
    return docs.select(*keys, low.alias("_low")).select(*keys, F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[SecretRule], keys: Sequence[str], text: str) -> DataFrame:
    """``keys..., _kinds``: for each text the rules whose trigram query it satisfies."""
    branches = [
        (rule.kind, number, gram, len(grams))
        for rule in rules
        for number, grams in enumerate(sorted(map(sorted, trigram_query(rule.pattern))))
        for gram in grams
    ]
    wanted = F.create_map(
        *[
            part
            for gram in sorted({b[2] for b in branches})
            for part in (
                F.lit(gram),
                F.array(
                    *[
                        F.struct(F.lit(k).alias("kind"), F.lit(n).alias("branch"), F.lit(size).alias("size"))
                        for k, n, g, size in branches
                        if g == gram
                    ]
                ),
            )
        ]
    )
    return (
        trigram_postings(docs, {b[2] for b in branches}, keys, text)
        .select(*keys, "trigram", F.inline(wanted[F.col("trigram")]))
        .groupBy(*keys, "kind", "branch")
        .agg(F.count_distinct("trigram").alias("_found"), F.max("size").alias("_size"))
        .where("_found = _size")
        .groupBy(*keys)
        .agg(F.collect_set("kind").alias("_kinds"))
    )


def _rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Leftmost non-overlapping matches as spans in code points, from the lengths of matches and of the gaps before them."""
    found = rf"\G([\s\S]*?)({rule.pattern})"
    parts = F.arrays_zip(
        *[
            F.transform(F.regexp_extract_all(text, F.lit(found), F.lit(group)), F.length).alias(name)
            for name, group in (("gap", 1), ("match", 2), ("value", 2 + rule.group))
        ]
    )

    def add(state, part):
        start = state["at"] + part["gap"]
        end = start + part["match"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(part["value"] >= rule.min_chars, F.array(span)).otherwise(F.array().cast(_SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, start, add, lambda state: state["spans"])


@keeps_underscored
def secret_spans(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``secrets``: all spans (start, rank of the rule, end, kind) in order of start and rule.

    Offsets count code points, ends are exclusive.  NULL and empty texts have
    no spans; an empty table gives an empty result.  The index is keyed by
    ``doc_id`` and a hash of the text, so repeated rows and repeated ids each
    get their own spans.  A column named ``secrets`` is replaced.
    """
    indexed = [r for r in rules if frozenset() not in trigram_query(r.pattern)]
    keyed = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    found = candidates(keyed, indexed, ["_id", "_hash"], "_text")
    body = F.coalesce(F.col(text), F.lit(""))
    nothing = F.array().cast(_SPANS)
    spans = [
        F.when(
            F.array_contains("_kinds", rule.kind) if rule in indexed else body.rlike(rule.pattern),
            _rule_spans(body, rule, rank),
        ).otherwise(nothing)
        for rank, rule in enumerate(rules)
    ]
    return docs.join(
        found, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left"
    ).select(*[c for c in docs.columns if c != "secrets"], F.array_sort(F.concat(*spans)).alias("secrets"))


@keeps_underscored
def redact_secrets(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; other columns unchanged."""

    def put(state, span):
        new = span["start"] >= state["at"]
        clean = F.substr(F.col(text), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["out"], clean, F.lit("["), span["kind"], F.lit("]"))).otherwise(state["out"]).alias("out"),
        )

    def finish(state):
        return F.concat(state["out"], F.substr(F.col(text), (state["at"] + 1).cast("int")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    redacted = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, put, finish)).otherwise(F.col(text))
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() == "secrets"}
    return secret_spans(docs.withColumnsRenamed(own), text=text, **options).select(
        *[redacted.alias(c) if c == text else F.col(own.get(c, c)).alias(c) for c in docs.columns]
    )


def span_digest(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
