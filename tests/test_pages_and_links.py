"""Markdown pages that read back as they were, links between issues, and the monthly backlog."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from docketeer.operators import activity, hierarchy
from docketeer.operators.bodies import STRUCTURE_COLUMNS, with_structure
from docketeer.plans.harvest import project_items
from docketeer.sinks import pages

# made-up pieces of hostile bodies, joined at random
PIECES = [
    "## Description", "## Preconditions", "## Acceptance Criteria", "### Business Value", "## Other", "### ", "## ", "  ## Description", "# Title",
    "- item", "-", "- - nested", "- ", "  - x `y` | z", "* star", "plain text", "", " ", "\t", "```", "| a | b | c | d |", "|--|--|--|--|", "|", "||", "| |",
    "| `` | s | v | d |", "| ` `x` ` | s | v | d | e |", "| - | - | - | - |", "| `id` | active | 1.0 | has - dash |", " ## Preconditions", "\r", "a\x0bb", "a - b", "\x1c", "日本語",
]
NAMES = ["plain", "## Description", "a\n## Preconditions\n- x", " two  spaces\t", "", "a b", "# #", "\r\n### Business Value\r\n- y", "$1 \\2"]


def test_pages_read_back_exactly(spark):
    draw = random.Random(8)
    bodies = ["\n".join(["## Description", " ## first line"][: draw.randint(0, 2)] + draw.choices(PIECES, k=draw.randint(0, 14))) for _ in range(3000)]
    rows = [("o", "r", i, draw.choice(NAMES), draw.choice(NAMES), draw.sample(NAMES, 2), draw.choice(NAMES), b) for i, b in enumerate(bodies)]
    issues = spark.createDataFrame(rows, "org string, repo string, number long, title string, state string, labels array<string>, html_url string, body string")
    moment = F.lit("2025-01-01").cast("timestamp")
    items = project_items(issues.withColumns({"created_at": moment, "updated_at": moment})).cache()
    written = pages.documentation_pages(items)
    again = {r.id: r for r in with_structure(written, "page").collect()}
    parts = 0
    for item in items.collect():
        page = again[item.id]
        for part in STRUCTURE_COLUMNS:
            assert (page[part] or None) == (item[part] or None), (part, page.page)
            parts += bool(item[part])
        assert page.page.split("\n")[0] == "# " + " ".join(item.title.split())
        assert page.path == item.id.replace("#", "/") + ".md"
    assert parts > 2000


@pytest.mark.parametrize("text, found", [
    ("#1", ["#1"]), ("see #1, #2 and (a.b/c-d_e#03).", ["#1", "#2", "a.b/c-d_e#03"]), ("#1 #1", ["#1"]), ("#1-2 #4.", ["#1", "#4"]),
    ("x#1 _#1 .#1 -#1 /#1 ##1 #1a #1_ #12b #", []), ("a/b/c#1 /b/c#1", []), ("é#1 #1é", ["#1"]), ("`#5`\n```\no/r#6\n```", ["#5", "o/r#6"]), ("", []),
])
def test_references(spark, text, found):
    assert spark.range(1).select(hierarchy.references(F.lit(text))).first()[0] == found


def listing(number, label, body, repo="r", created=dt.datetime(2025, 1, 5), closed=None, state=None, fetched=1):
    """A made-up listing row of a documentation issue."""
    return (number * 10 + fetched, "o", repo, label, dt.datetime(2025, 6, fetched), number, state or ("closed" if closed else "open"), body, [(label,)], created, closed)


LISTING = ("listing_id long, org string, repo string, query_label string, fetched_at timestamp, number long, state string, body string, "
           "labels array<struct<name:string>>, created_at timestamp, closed_at timestamp")
STORY, FEATURE, FUNCTIONALITY = "DocumentedUserStory", "DocumentedFeature", "DocumentedFunctionality"


def test_links_in_both_directions(spark):
    rows = [
        listing(1, STORY, "features: #2, o/other#2, #3 #99 #1"),  # a functionality is two levels down, #99 unknown
        listing(2, FEATURE, None),
        listing(2, FEATURE, "part of o/r#1", repo="other"),
        listing(3, FUNCTIONALITY, "#2 and O/r#2"),  # names compare exactly
        listing(4, FUNCTIONALITY, "#2 o/other#02"),
        listing(5, FUNCTIONALITY, "#1"),
        listing(6, FUNCTIONALITY, "old #2"), listing(6, FUNCTIONALITY, "new", fetched=2),
        listing(7, "DocumentedUserStories", "#2"),
        listing(8, FEATURE, "#5 #99999999999999999999"),
    ]
    found = {(r.repo, r.number): (r.parents, r.children, r.problem) for r in hierarchy.documentation_hierarchy(spark.createDataFrame(rows, LISTING)).collect()}
    assert found == {
        ("r", 1): ([], ["o/other#2", "o/r#2"], None),
        ("r", 2): (["o/r#1"], ["o/r#3", "o/r#4"], None),
        ("other", 2): (["o/r#1"], ["o/r#4"], None),
        ("r", 3): (["o/r#2"], [], None),
        ("r", 4): (["o/other#2", "o/r#2"], [], "several_features"),
        ("r", 5): (["o/r#8"], [], None),
        ("r", 6): ([], [], "no_feature"),
        ("r", 8): ([], ["o/r#5"], None),
    }


def test_silent_months_and_the_balance(spark):
    day = lambda month, day=5: dt.datetime(2025, month, day)
    rows = [
        listing(1, STORY, "", created=day(1, 31), closed=day(4, 1)),
        listing(2, STORY, "", created=day(2), closed=day(1)),  # closed before it was opened
        listing(3, STORY, "", created=day(2), state="closed"),  # without a closing time
        listing(4, STORY, "", created=day(2), closed=day(3), state="open"),
        listing(5, STORY, "", repo="late", created=day(5)),
    ]
    found = {(r.repo, r.month.month): (r.opened, r.closed, r.open_at_end) for r in activity.monthly_backlog(spark.createDataFrame(rows, LISTING)).collect()}
    assert found == {("r", 1): (1, 0, 1), ("r", 2): (3, 1, 3), ("r", 3): (0, 0, 3), ("r", 4): (0, 1, 2), ("r", 5): (0, 0, 2), ("late", 5): (1, 0, 1)}
