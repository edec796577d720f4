"""The full-text index of issues against a plain calculation, and searches of the written index."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import Counter

import regex

from docketeer.operators import search

STORY = "DocumentedUserStory"
# made-up issues: (number, title, body)
ISSUES = [
    (1, "Export the Report", "report, REPORT and report_2"), (2, None, None), (3, "", "the the the"), (4, "ｆｕｌｌ width ﬁle", "Straße É é 日本語"),
    (5, "a", "b " * 5000 + "report"), (6, "İstanbul ΣΑΣ", "x-y x.y ²"), (7, "the end", "no\nreports\r\nhere"),
]
LISTINGS = "listing_id long, org string, repo string, query_label string, fetched_at timestamp, number long, title string, body string"


def plain_index(issues):
    words = lambda text: regex.findall(r"[\p{L}\p{N}\p{M}]+", unicodedata.normalize("NFKC", text or "").lower())
    counts = {number: Counter(words(title) + words(body)) for number, title, body in issues}
    holders = Counter(term for count in counts.values() for term in count)
    mean = sum(count.total() for count in counts.values()) / len(counts)
    score = lambda n, f, d: math.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * d / mean)
    return {(term, number): (f, score(holders[term], f, count.total())) for number, count in counts.items() for term, f in count.items()}


def test_index_and_search(spark, scratch_dir):
    rows = [(n, "o", "r", STORY, dt.datetime(2025, 1, 2), n, title, body) for n, title, body in ISSUES]
    rows += [(90, "o", "r", STORY, dt.datetime(2025, 1, 1), 1, "older", "version"), (91, "o", "r", "bug", dt.datetime(2025, 1, 1), 8, "report", "")]
    search.write_search_index(search.build_search_index(spark.createDataFrame(rows, LISTINGS)), f"{scratch_dir}/index")
    index = spark.read.parquet(f"{scratch_dir}/index")
    found = {(r.term, r.number): (r.occurrences, r.score) for r in index.collect()}
    expected = plain_index(ISSUES)
    assert found.keys() == expected.keys()
    assert all(found[k][0] == f and math.isclose(found[k][1], score, rel_tol=1e-9) for k, (f, score) in expected.items())

    best = [(r.number, r.score) for r in search.search_issues(index, "THE report, the Report!").collect()]
    totals = {n: sum(expected.get((term, n), (0, 0))[1] for term in ("the", "report")) for n, *_ in ISSUES}
    assert [n for n, _ in best] == sorted((n for n in totals if totals[n]), key=lambda n: -totals[n])
    assert all(math.isclose(score, totals[n]) for n, score in best)
    assert search.search_issues(index, " ?! ").count() == 0
