"""Hand-written cases for the Markdown rules, evaluated by Spark on made-up issue bodies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docketeer.functions import render, text
from docketeer.operators import bodies


def run(spark, body, column_fn):
    df = spark.createDataFrame([(body,)], "body string")
    return df.select(column_fn(F.col("body")).alias("v")).first()["v"]


def structure(spark, body):
    df = spark.createDataFrame([(1, body)], "listing_id bigint, body string")
    row = bodies.with_structure(df).first()
    return (row["description"], row["business_value"], row["preconditions"],
            [tuple(c) for c in row["acceptance_criteria"]] if row["acceptance_criteria"] else None)


# made-up bodies in the shape issue templates produce
BODY = """Intro text
## Description
First line of the story.

### Notes
ignored
## Business Value
not the level-three one
### Business Value
- faster exports
  - nested point
* star is ignored
1. numbers are ignored
-no space is ignored
- [x] checked stays
## Preconditions
- user is signed in
## Acceptance Criteria
| ID | State | Version | Description |
|----|:-----:|---------|-------------|
| `AC-1` | Active | 1.0 | works |
| AC-2 | | Deprecated | 2.0 | shifted left |
| AC-3 | Active | 1.0 |
| ID | State | Version | Description |
"""


def test_template_body(spark):
    description, business, pre, criteria = structure(spark, BODY)
    assert description == "First line of the story."
    assert business == ["faster exports", "nested point", "[x] checked stays"]
    assert pre == ["user is signed in"]
    assert criteria == [
        ("AC-1", "Active", "1.0", "works"),
        ("AC-2", "Deprecated", "2.0", "shifted left"),
        ("ID", "State", "Version", "Description"),
    ]


def test_crlf_body_finds_the_same_parts(spark):
    lf = structure(spark, BODY)
    crlf = structure(spark, BODY.replace("\n", "\r\n"))
    assert crlf == lf


@pytest.mark.parametrize(
    "body, expected",
    [
        ("## Description\nkept\n#### deep\nstill kept", "kept\n#### deep\nstill kept"),
        ("## Description\nkept\n # not a heading\n ## indented\nmore", "kept\n # not a heading\n ## indented\nmore"),
        ("## Description\nkept\n```\n## Other\n```", "kept\n```"),
        ("## description\nwrong case", None),
        ("## Description  \n  padded name  \n", "padded name"),
        ("## Description\nfirst\n## Description\nsecond", "first"),
        ("## Description\n## Next\nbody", ""),
        (None, None),
    ],
)
def test_section_rules(spark, body, expected):
    assert run(spark, body, lambda b: text.section(b, "Description")) == expected


def test_narrative_counts_an_indented_first_subheading(spark):
    body = "## Description\n   ### Sub\ntext under sub"
    assert run(spark, body, lambda b: text.narrative(text.section(b, "Description"))) == ""


def test_empty_parts_are_null(spark):
    assert structure(spark, "## Description\n\n## Preconditions\nno bullets here") == (None, None, None, None)
    assert structure(spark, "") == (None, None, None, None)


def test_separator_and_header_rows(spark):
    body = "## Acceptance Criteria\n| a | b | c | d |\n| --- | --- | --- | --- |\n|---|\n| 1 | 2 | 3 | 4 | 5 |\n"
    assert structure(spark, body)[3] == [("1", "2", "3", "4")]


def test_criterion_id_loses_backticks_then_spaces(spark):
    body = "## Acceptance Criteria\n| h | h | h | h |\n| ` `AC` ` | s | v | d |\n"
    assert structure(spark, body)[3] == [("`AC`", "s", "v", "d")]


@pytest.mark.parametrize(
    "title, expected",
    [
        ('a<b>c:"d"/e|f?g*h#i{j}k(l)m`n', "abcdefghijklmn"),
        ("many...dots  and   spaces", "many.dots_and_spaces"),
        ("tab\there\\slash", "tab\there\\slash"),
        ("a. .b", "a._.b"),
    ],
)
def test_safe_names(spark, title, expected):
    once = run(spark, title, render.safe_name)
    assert once == expected
    assert run(spark, once, render.safe_name) == once


def test_iso_text_adds_fraction_only_when_needed(spark):
    df = spark.createDataFrame(
        [("2025-01-02 03:04:05",), ("2025-01-02 03:04:05.000120",)], "t string"
    ).select(F.to_timestamp("t").alias("t"))
    got = [r[0] for r in df.select(render.iso_utc(F.col("t"))).collect()]
    assert got == ["2025-01-02T03:04:05+00:00", "2025-01-02T03:04:05.000120+00:00"]


def test_repeated_json_keys_keep_the_last_value(spark):
    # made-up board-list response whose node repeats a key
    from docketeer.session import prepare_session
    from docketeer.sources import catalog

    prepare_session(spark)
    payload = '{"data": {"repository": {"projectsV2": {"nodes": [{"id": "P1", "title": "old", "title": "Docs"}]}}}}'
    pages = spark.createDataFrame(
        [(1, "projects", "o", "r", None, 200, payload)],
        "page_id bigint, kind string, org string, repo string, project_id string, http_status int, payload string",
    )
    assert [r["reason"] for r in catalog.triage_responses(pages, pages.limit(0)).collect()] == [None]
