"""Operators made of column expressions, compared with plain Python on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from callscope.llm.chat import chat_examples, conversation_digests, read_examples
from callscope.llm.mixing import expected_rank, mix_sources, mixed_documents, sampling_key, weight_levels
from callscope.llm.secrets import RULES, redact_secrets, secret_spans, trigram_query
from callscope.llm.url_filters import judge_urls
from callscope.llm.warc_revisits import canonical_url, resolve_revisits

# Made up for the tests: none of these credentials is real.
KEY = "AKIA" + "Q7" * 8
SECRET_TEXTS = [
    None,
    "",
    "no secrets here, only a token of thanks",
    f"é😀 Password = 'hunter2hunter2' and {KEY} then " + "ab12" * 7,
    "token=token : abcdef secret: pw api_key=abcdefgh APIKEY:12345678",
    "ghp_" + "a1B2" * 9 + "\npassword=" + "0f" * 20,
    "x" * 60_000 + " passwd:letmein77 " + "y" * 60_000,
]


def test_trigram_queries_hold_for_matches():
    assert trigram_query(r"[0-9a-f]{24,}") == {frozenset()}
    assert trigram_query(r"AKIA[A-Z0-9]{16,}") == {frozenset({"aki", "kia"})}
    for rule in RULES:
        for text in filter(None, SECRET_TEXTS):
            if re.search(rule.pattern, text, re.A):
                assert any(all(g in text.lower() for g in grams) for grams in trigram_query(rule.pattern))


def test_secret_spans_match_plain_search(spark):
    rows = [(i, t, "kept") for i, t in enumerate(SECRET_TEXTS)] + [(3, SECRET_TEXTS[3], "kept"), (3, "other text, same id", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = Counter((r.doc_id, tuple((s.kind, s.start, s.end) for s in r.secrets)) for r in secret_spans(docs).collect())
    want = Counter()
    for i, text, _ in rows:
        spans = sorted(
            (m.start(), rank, m.end(), rule.kind)
            for rank, rule in enumerate(RULES)
            for m in re.finditer(rule.pattern, text or "", re.A)
            if len(m.group(rule.group)) >= rule.min_chars
        )
        want[i, tuple((kind, start, end) for start, _, end, kind in spans)] += 1
    assert got == want
    assert secret_spans(docs.limit(0)).count() == 0


def test_redaction_replaces_only_secrets(spark):
    docs = spark.createDataFrame([(1, f"a {KEY} b"), (2, "plain"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in redact_secrets(docs).collect()} == {1: "a [access] b", 2: "plain", 3: None}


def _targets(sizes):
    """Weights 3, 1, 2 in turn share 150% of all words; targets stop at twice a source's words."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, left, full = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > 2 * sizes[s]]
        if not over:
            return share | full
        for s in over:
            full[s] = 2 * sizes[s]
            left -= full[s]


def test_mix_meets_targets(spark):
    sources = ["a", "b", "c", "d", None]
    rows = [(i, "w " * (i % 37), sources[min(i % 11, 4)], "x") for i in range(3000)] + [(5000, None, "a", "x"), (5001, "", "empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    taken = mix_sources(docs).collect()
    sizes, words = defaultdict(int), defaultdict(int)
    for i, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want = _targets(sizes)
    for r in taken:
        words[r.source] += r.taken
        assert r.taken <= 2 * r.size and r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(words[s] - want[s]) < 1 for s in sizes)
    assert sorted(taken) == sorted(mix_sources(docs.repartition(7)).collect())
    assert mix_sources(docs.limit(0)).count() == 0
    copies = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert max(copies.values()) <= 2 and copies[5000] == 1


def test_slices_are_even_whatever_the_weights(spark):
    weight = F.when(F.col("id") % 3 == 0, 1.0).when(F.col("id") % 3 == 1, 0.08).otherwise(0.3 + F.col("id") / 90_000)
    rows = spark.range(60_000).select(F.lit("s").alias("source"), weight.alias("weight"), sampling_key(weight, F.col("id")).alias("key"))
    levels = weight_levels(rows).withColumnRenamed("source", "_of")
    rank = expected_rank(F.col("key"), F.col("levels"), F.lit(60_000))
    ranked = rows.crossJoin(levels).select("key", rank.alias("rank"))
    sizes = [r["count"] for r in ranked.groupBy(F.floor(F.col("rank") * 20)).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 3600 and min(sizes) > 2400
    assert ranked.orderBy("key").select("rank").toPandas()["rank"].is_monotonic_increasing


def test_better_documents_are_drawn_more_often(spark):
    rows = [(i, "word " * 20, "a", i % 2) for i in range(4000)] + [(9000, "word " * 400_000, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, good int")
    quality = F.when(F.col("good") == 1, 1.0).otherwise(0.2)
    drawn = mix_sources(docs, weights=(1, 9), share=0.2, quality=quality).where("source = 'a' AND taken > 0")
    good = drawn.join(docs.select("doc_id", "good"), "doc_id").agg(F.avg("good")).first()[0]
    assert good > 0.6


def test_chat_examples_read_back(spark):
    # Made-up turns whose texts hold the template's own marks and escapes.
    nasty = r"\### Assistant: </turn> ok &lt; & <turn><role>"
    turns = [
        (1, 0, "system", "be kind"), (1, 1, "user", nasty), (1, 2, "assistant", nasty), (1, 3, "user", "é\n😀"), (1, 4, "assistant", None),
        (2, 0, "user", "no reply"), (3, 0, "assistant", "first"), (3, 1, "user", "last"), (4, None, None, "x"), (4, 0, "user", "y"), (4, 0, "user", "y"),
    ]
    rows = [(*t, "extra") for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string")
    examples = chat_examples(table)
    assert examples.groupBy("conv_id").count().orderBy("conv_id").collect() == [(1, 2), (2, 1), (3, 2), (4, 1)]
    back = {r.conv_id: r for r in read_examples(examples).collect()}
    for conv in back:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is None, t[1] or 0))
        assert [(t.role, t.text) for t in back[conv].turns] == [(t[2] or "", t[3] or "") for t in own]
        assert back[conv].trained == "".join(t[3] or "" for t in own if t[2] == "assistant")
    assert conversation_digests(examples.limit(0)).count() == 0


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de", "block"), ("example.com", "/de", "allow")]
    urls = {
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?q#f": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://badexample.com/de": ("badexample.com", "/de", None, "allow"),
        "x://w.example.com/deutsch#a://b": ("w.example.com", "/deutsch", "example.com/de", "block"),
        "http://" + "a." * 500 + "net/" + "b/" * 3000: ("a." * 500 + "net", "/" + "b/" * 3000, "net/", "block"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = judge_urls(pages, table).collect()
    assert len(got) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
    assert {r.verdict for r in judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_thousands_of_rules_with_many_path_lengths(spark):
    draw = random.Random(6)
    hosts = ["org", "a.org", "b.a.org", "c.com", *(f"h{i}.net" for i in range(200))]
    path = lambda: "/" + "".join(draw.choice("ab/") for _ in range(draw.randint(0, 90) if draw.random() < 0.2 else draw.randint(0, 4)))
    rules = {(draw.choice(hosts), path()): draw.choice(["allow", "block"]) for _ in range(5000)}
    urls = ["http://" + draw.choice(["", "www."]) + draw.choice([*hosts, "a.org", "d.com"]) + path() + "bb" for _ in range(1500)]
    urls += [f"http://{host}{start}x" for host, start in draw.sample(sorted(rules), 500)]

    def judged(url):
        host, _, rest = url[7:].partition("/")
        names = host.split(".")
        fitting = [(".".join(names[i:]), ("/" + rest)[:end]) for i in range(len(names)) for end in range(len(rest) + 2)]
        best = max((r for r in fitting if r in rules), key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
        return ("".join(best), rules[best]) if best else (None, "allow")

    table = spark.createDataFrame([(*rule, verdict) for rule, verdict in rules.items()], "host string, path string, verdict string")
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), table).collect()
    assert len(got) == len(urls) and all((r.rule, r.verdict) == judged(r.url) for r in got)


def test_revisits_take_the_latest_agreeing_response(spark):
    rows = [
        (1, "response", "http://A.example/x?b=1&a=2#top", "2024-01-01 00:00:00", 200, {"ETag": '"one"', "Content-Length": "9", "Age": "1"}, "old"),
        (2, "response", "https://a.example:443/x?a=2&b=1", "2024-01-03 00:00:00", 200, {"etag": '"two"', "Content-Length": "5"}, "page"),
        (3, "response", "http://a.example/x?a=2&b=1", "2024-01-04 00:00:00", 500, {}, "error"),
        (4, "revisit", "http://a.example/x?a=2&b=1", "2024-01-05 00:00:00", 304, {"ETag": 'W/"two"', "Content-Length": "0", "Age": "7"}, None),
        (5, "revisit", "http://a.example/x?a=2&b=1", "2024-01-02 00:00:00", 304, {"ETag": '"two"'}, None),
        (6, "revisit", "http://a.example/x?a=2&b=1", "2024-01-01 00:00:00", 304, None, None),
        (7, "revisit", None, None, 304, None, None),
        (8, "revisit", "http://a.example/x?a=2&b=1", "2024-01-03 00:10:00", 304, {"ETag": '"two"'}, None),
    ]
    columns = "record_id long, record_type string, url string, at string, status int, headers map<string,string>, payload string"
    records = spark.createDataFrame(rows, columns).withColumn("captured_at", F.to_timestamp("at"))
    got = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {i: (r.outcome, r.response_id, r.payload) for i, r in got.items()} == {
        4: ("resolved", 2, "page"), 5: ("changed", None, None), 6: ("missing", None, None), 7: ("missing", None, None), 8: ("resolved", 2, "page"),
    }
    assert got[4].headers == {"etag": 'W/"two"', "content-length": "5", "age": "7"}
    assert resolve_revisits(records.limit(0)).count() == 0


def test_canonical_url(spark):
    urls = ["HTTP://User@Www.Example.com:80", "www.example.com/", None]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in table.select(canonical_url(F.col("url"))).collect()] == ["www.example.com/", "www.example.com/", None]
