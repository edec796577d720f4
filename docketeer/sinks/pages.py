"""Exported issues as Markdown pages that can be published, and read back.

A page has the layout that ``operators.bodies`` reads, so its four parts can be extracted from it again,
exactly as they were.  Three things could break that: line ends in a title, tag or url, which would start
a line of their own; a description that begins like a heading; and backticks at the ends of a criterion's
id.  The first are folded into spaces, the others are kept apart by a space that reading removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITE_SPACE
from ..operators.bodies import ACCEPTANCE_CRITERIA, BUSINESS_VALUE, DESCRIPTION, PRECONDITIONS

_SPACES = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITE_SPACE) + "]+"


def _one_line(text: Column) -> Column:
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " "))


def _list_items(items: Column) -> Column:
    return F.array_join(F.transform(items, lambda item: F.concat(F.lit("- "), item)), "\n")


def _criteria_table(criteria: Column) -> Column:
    def row(c: Column) -> Column:
        plain = (c["id"] != "") & ~c["id"].startswith("`") & ~c["id"].endswith("`")
        ident = F.when(plain, F.concat(F.lit("`"), c["id"], F.lit("`"))).otherwise(F.concat(F.lit("` "), c["id"], F.lit(" `")))
        return F.concat(F.lit("| "), F.concat_ws(" | ", ident, c["state"], c["version"], c["description"]), F.lit(" |"))

    return F.concat(F.lit("| Id | State | Version | Description |\n|---|---|---|---|\n"), F.array_join(F.transform(criteria, row), "\n"))


def documentation_page() -> Column:
    """The page of an export item (columns as ``plans.harvest.project_items`` gives them)."""
    like_heading = F.col("description").startswith("#")
    described = F.when(like_heading, F.concat(F.lit(" "), F.col("description"))).otherwise(F.col("description"))
    facts = {"State": F.col("state"), "Tags": F.array_join("tags", ", "), "Source": F.col("url")}
    blocks = [
        F.concat(F.lit("# "), _one_line(F.col("title"))),
        F.concat_ws("\n", *[F.concat(F.lit(f"- {name}: "), _one_line(value)) for name, value in facts.items()]),
        F.lit(f"## {DESCRIPTION}"),
        F.when(F.col("description") != "", described),
        F.when(F.size("business_value") > 0, F.concat(F.lit(f"### {BUSINESS_VALUE}\n\n"), _list_items(F.col("business_value")))),
        F.when(F.size("preconditions") > 0, F.concat(F.lit(f"## {PRECONDITIONS}\n\n"), _list_items(F.col("preconditions")))),
        F.when(F.size("acceptance_criteria") > 0, F.concat(F.lit(f"## {ACCEPTANCE_CRITERIA}\n\n"), _criteria_table(F.col("acceptance_criteria")))),
    ]
    return F.concat(F.concat_ws("\n\n", *blocks), F.lit("\n"))  # parts that are null leave no gap


def documentation_pages(items: DataFrame) -> DataFrame:
    """``id``, ``path`` (``org/repo/number.md``) and Markdown ``page`` of every export item."""
    path = F.concat(F.regexp_replace("id", "#([0-9]+)$", "/$1"), F.lit(".md"))
    return items.select("id", path.alias("path"), documentation_page().alias("page"))
