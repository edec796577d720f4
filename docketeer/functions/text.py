"""Markdown extraction as built-in Spark expressions.

An issue body is cut into blocks at heading lines, and the block of a named heading gives a
section.  Everything here is a column expression, so it runs inside the JVM, needs no
shuffle, and works on bodies of any length.

Rules:
* A heading line starts in column 0 with ``## `` (or ``### ``) and one more character on
  the line.  Its name is the rest of the line with outer white space removed, compared
  exactly; the first match wins.  ``#`` and ``####`` lines end nothing and code fences are
  not special.  Only ``\\n`` ends a line for headings, so CRLF bodies work.
* Text is stripped of outer Unicode white space (the characters below).
* Bullets are stripped lines starting with ``- ``; nesting is flattened.
* Tables are stripped lines starting with ``|``; separator rows are dropped, then the first
  remaining row (the header); cells are split on every pipe, stripped, and empty cells are
  removed so later cells shift left; rows with four or more cells give one criterion, whose
  id loses its outer backticks and then its outer white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from the ends of text: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = "".join(
    chr(c)
    for c in (
        *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)

# Java patterns; (?d) makes only \n a line end for ^ and [^\n].
SECTION_SPLIT = r"(?dm)^(?=## [^\n])"
SUBSECTION_SPLIT = r"(?dm)^(?=#{2,3} [^\n])"
SECTION_HEADING = r"\A## ([^\n]+)"
SUBSECTION_HEADING = r"\A### ([^\n]+)"
NARRATIVE_CUT = r"(?dm)^### [^\n]"
FIRST_LINE = r"\A[^\n]*"
# Every line break Python's str.splitlines knows.
LINE_BREAK = "\\r\\n|[\\n\\r\\x0B\\f\\x1C-\\x1E\\x85\\x{2028}\\x{2029}]"
# What a row between a table's header and its body consists of.
SEPARATOR_CHARACTERS = "|-:" + WHITE_SPACE

CRITERION_FIELDS = ("id", "state", "version", "description")


def strip(text: Column) -> Column:
    """Remove outer Unicode white space (the set above)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def _block_named(blocks: Column, heading_pattern: str, name: str) -> Column:
    """The first block whose heading line carries ``name`` (null when none does)."""
    matching = F.filter(
        blocks,
        lambda b: b.rlike(heading_pattern) & (strip(F.regexp_extract(b, heading_pattern, 1)) == F.lit(name)),
    )
    return F.get(matching, 0)


def _block_text(block: Column) -> Column:
    """The text after a block's heading line, stripped."""
    return strip(F.regexp_replace(block, FIRST_LINE, ""))


def section_blocks(body: Column) -> Column:
    """Body cut before every level-two heading line."""
    return F.split(body, SECTION_SPLIT, -1)


def subsection_blocks(body: Column) -> Column:
    """Body cut before every level-two or level-three heading line."""
    return F.split(body, SUBSECTION_SPLIT, -1)


def section(body: Column, name: str, blocks: Column | None = None) -> Column:
    """Text under the first ``## name`` heading up to the next level-two heading."""
    blocks = section_blocks(body) if blocks is None else blocks
    return _block_text(_block_named(blocks, SECTION_HEADING, name))


def subsection(body: Column, name: str, blocks: Column | None = None) -> Column:
    """Text under the first ``### name`` heading up to the next level-two or -three heading."""
    blocks = subsection_blocks(body) if blocks is None else blocks
    return _block_text(_block_named(blocks, SUBSECTION_HEADING, name))


def narrative(text: Column) -> Column:
    """A section's text before its first level-three heading line, stripped."""
    return strip(F.get(F.split(strip(text), NARRATIVE_CUT, 2), 0))


def lines(text: Column) -> Column:
    """Split text at every line break Python's ``str.splitlines`` knows."""
    return F.split(text, LINE_BREAK, -1)


def bullets(text: Column) -> Column:
    """Dash list items of a text, in line order."""
    stripped = F.transform(lines(text), strip)
    items = F.filter(stripped, lambda ln: ln.startswith("- "))
    return F.transform(items, lambda ln: strip(F.substring(ln, 3, 1 << 30)))


def criteria(text: Column) -> Column:
    """Acceptance-criteria table rows as structs of id, state, version and description."""
    stripped = F.transform(lines(text), strip)
    separates = lambda ln: ln.endswith("|") & (F.translate(ln, SEPARATOR_CHARACTERS, "") == "")
    table = F.filter(stripped, lambda ln: ln.startswith("|") & ~separates(ln))
    body_rows = F.slice(table, 2, 1 << 30)
    cells = F.transform(
        body_rows,
        lambda row: F.filter(F.transform(F.split(row, r"\|", -1), strip), lambda c: c != F.lit("")),
    )
    wide = F.filter(cells, lambda c: F.size(c) >= 4)
    return F.transform(
        wide,
        lambda c: F.struct(
            strip(F.btrim(F.get(c, 0), F.lit("`"))).alias("id"),
            F.get(c, 1).alias("state"),
            F.get(c, 2).alias("version"),
            F.get(c, 3).alias("description"),
        ),
    )


def empty_to_null(text: Column) -> Column:
    """Null for an empty string."""
    return F.when(text != F.lit(""), text)


def nonempty_or_null(values: Column) -> Column:
    """Null for an empty array."""
    return F.when(F.size(values) > 0, values)
