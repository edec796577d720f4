"""Structured fields from issue bodies: sections, narratives, bullets and criteria tables.

All work is per row with built-in expressions (see ``functions.text``).  The per-listing
jobs extract first and remove repeated listing rows afterwards, so the one shuffle they
need moves extracted fields, never bodies; ``with_structure`` needs none at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import render, text
from ..sources.listings import KEY, per_listing
from .issues import latest_rows

DESCRIPTION = "Description"
BUSINESS_VALUE = "Business Value"
PRECONDITIONS = "Preconditions"
ACCEPTANCE_CRITERIA = "Acceptance Criteria"

CRITERIA_TYPE = "array<struct<id:string,state:string,version:string,description:string>>"
STRUCTURE_COLUMNS = ("description", "business_value", "preconditions", "acceptance_criteria")


def body_sections(issue_listings: DataFrame, heading: str = DESCRIPTION) -> DataFrame:
    """Per listing, the text of the first level-two section named ``heading``."""
    return per_listing(issue_listings, text.section(F.col("body"), heading).alias("section"))


def body_subsections(issue_listings: DataFrame, heading: str = BUSINESS_VALUE) -> DataFrame:
    """Per listing, the text of the first level-three section named ``heading``."""
    return per_listing(issue_listings, text.subsection(F.col("body"), heading).alias("subsection"))


def body_narratives(issue_listings: DataFrame, heading: str = DESCRIPTION) -> DataFrame:
    """Per listing with the section, its text before the first level-three heading."""
    sections = issue_listings.select(
        "listing_id", text.section(F.col("body"), heading).alias("section")
    ).where(F.col("section").isNotNull())
    return per_listing(sections, text.narrative(F.col("section")).alias("narrative"))


def body_bullets(issue_listings: DataFrame, heading: str = PRECONDITIONS) -> DataFrame:
    """One row per dash item of the section named ``heading``, with its position."""
    sections = issue_listings.select("listing_id", text.section(F.col("body"), heading).alias("section"))
    items = sections.select("listing_id", F.posexplode(text.bullets(F.col("section"))).alias("bullet_pos", "item"))
    return items.select("listing_id", F.col("bullet_pos").cast("int"), "item").distinct()


def _criteria(body: str) -> Column:
    return text.criteria(text.section(F.col(body), ACCEPTANCE_CRITERIA))


def criteria_rows(df: DataFrame, ids: list[str], body: str = "body") -> DataFrame:
    """One row per acceptance-criteria table row of each body, keyed by ``ids``."""
    return _exploded_criteria(df.select(*ids, _criteria(body).alias("criteria")), ids)


def _exploded_criteria(df: DataFrame, ids: list[str]) -> DataFrame:
    return df.select(*ids, F.posexplode("criteria").alias("row_pos", "c")).select(
        *ids,
        F.col("row_pos").cast("int"),
        F.col("c.id").alias("criterion_id"),
        F.col("c.state").alias("state"),
        F.col("c.version").alias("version"),
        F.col("c.description").alias("description"),
    )


def has_criteria(body: str = "body") -> Column:
    """Whether a body has an acceptance-criteria row."""
    return F.coalesce(F.size(_criteria(body)) > 0, F.lit(False))


def acceptance_criteria_rows(issue_listings: DataFrame) -> DataFrame:
    """One row per acceptance-criteria table row of each listing's body."""
    return criteria_rows(issue_listings, ["listing_id"]).distinct()


def with_structure(df: DataFrame, body: str = "body") -> DataFrame:
    """Add description, business_value, preconditions and acceptance_criteria.

    Each is null when its heading is absent or its text or list is empty.  The body is cut
    into level-two and level-two-or-three blocks once, in its own projection; the four fields
    are read from those blocks in the next, and empty ones become null in the last, so that
    no list is built twice.
    """
    staged = df.select(
        "*",
        text.section_blocks(F.col(body)).alias("_sections"),
        text.subsection_blocks(F.col(body)).alias("_subsections"),
    )
    b = F.col(body)
    parts = {
        "description": text.narrative(text.section(b, DESCRIPTION, F.col("_sections"))),
        "business_value": text.bullets(text.subsection(b, BUSINESS_VALUE, F.col("_subsections"))),
        "preconditions": text.bullets(text.section(b, PRECONDITIONS, F.col("_sections"))),
        "acceptance_criteria": text.criteria(text.section(b, ACCEPTANCE_CRITERIA, F.col("_sections"))).cast(CRITERIA_TYPE),
    }
    rows = [F.col(c) for c in df.columns]
    read = staged.select(*rows, *[part.alias(name) for name, part in parts.items()])
    filled = [(text.empty_to_null if name == "description" else text.nonempty_or_null)(F.col(name)).alias(name) for name in parts]
    return read.select(*rows, *filled)


def structure_bodies(issue_listings: DataFrame) -> DataFrame:
    """The four structured fields of every listing's body."""
    return with_structure(issue_listings.select("listing_id", "body")).drop("body").distinct()


def body_completeness(issue_listings: DataFrame) -> DataFrame:
    """Per issue's latest row, which structured fields are present and how many miss."""
    parts = {
        "has_description": "description",
        "has_business_value": "business_value",
        "has_preconditions": "preconditions",
        "has_criteria": "acceptance_criteria",
    }
    order = ["listing_id", "fetched_at"]
    structured = with_structure(issue_listings.select(*KEY, *order, "body"))
    # only these flags cross the shuffle, not the bodies
    latest = latest_rows(structured.select(*KEY, *order, *[F.col(c).isNotNull().alias(flag) for flag, c in parts.items()]))
    missing = sum((F.when(F.col(flag), 0).otherwise(1) for flag in parts), F.lit(0))
    return latest.select(*KEY, *parts, missing.cast("int").alias("missing_count"), (missing == 0).alias("complete"))


def latest_criteria(issue_listings: DataFrame) -> DataFrame:
    """Acceptance-criteria rows of each issue key's latest body."""
    rows = issue_listings.select(*KEY, "listing_id", "fetched_at", _criteria("body").alias("criteria"))
    return _exploded_criteria(latest_rows(rows), KEY)


def criteria_id_conflicts(issue_listings: DataFrame) -> DataFrame:
    """Criterion ids occurring in two or more rows of one latest body."""
    return (
        latest_criteria(issue_listings)
        .groupBy(*KEY, "criterion_id")
        .agg(F.count("*").alias("occurrences"), F.array_sort(F.collect_set("state")).alias("states"))
        .where(F.col("occurrences") >= 2)
    )


def criteria_state_summary(issue_listings: DataFrame) -> DataFrame:
    """Criteria and issues per repository and criterion state."""
    return (
        latest_criteria(issue_listings)
        .groupBy("org", "repo", "state")
        .agg(F.count("*").alias("criteria"), F.count_distinct(*KEY).alias("issues"))
    )


# -- reference SQL (DuckDB) ---------------------------------------------------------------
# DuckDB's regular expressions have no lookahead, so a marker character is inserted before
# each heading line and the body is split on it.

_WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in text.WHITE_SPACE) + ")"
_LINE_BREAK_SQL = "'\\r\\n|[\\n\\r\\x0b\\x0c\\x1c-\\x1e\\x{85}\\x{2028}\\x{2029}]'"


def _strip_sql(e: str) -> str:
    return f"trim({e}, {_WS_SQL})"


def _blocks_sql(body: str, levels: str) -> str:
    marked = f"regexp_replace({body}, '(?m)^({levels} [^\\n])', chr(1) || '\\1', 'g')"
    return f"string_split({marked}, chr(1))"


def section_sql(body: str, name: str) -> str:
    """DuckDB text of ``text.section``."""
    block = (
        f"list_filter({_blocks_sql(body, '##')}, lambda b: regexp_matches(b, '^## [^\\n]') "
        f"AND {_strip_sql(chr(39) + chr(39) + ' || ' + 'regexp_extract(b, ' + chr(39) + '^## ([^\\n]+)' + chr(39) + ', 1)')} = '{name}')[1]"
    )
    return _strip_sql(f"regexp_replace({block}, '^[^\\n]*', '')")


def subsection_sql(body: str, name: str) -> str:
    """DuckDB text of ``text.subsection``."""
    block = (
        f"list_filter({_blocks_sql(body, '#{2,3}')}, lambda b: regexp_matches(b, '^### [^\\n]') "
        f"AND {_strip_sql('regexp_extract(b, ' + chr(39) + '^### ([^\\n]+)' + chr(39) + ', 1)')} = '{name}')[1]"
    )
    return _strip_sql(f"regexp_replace({block}, '^[^\\n]*', '')")


def narrative_sql(section: str) -> str:
    """DuckDB text of ``text.narrative``."""
    cut = f"regexp_replace({_strip_sql(section)}, '(?m)^### [^\\n]', chr(1))"
    return _strip_sql(f"split_part({cut}, chr(1), 1)")


def bullets_sql(section: str) -> str:
    """DuckDB text of ``text.bullets``."""
    lines = f"list_transform(regexp_split_to_array({section}, {_LINE_BREAK_SQL}), lambda l: {_strip_sql('l')})"
    items = f"list_filter({lines}, lambda l: starts_with(l, '- '))"
    return f"list_transform({items}, lambda l: {_strip_sql('substr(l, 3)')})"


def criteria_sql(section: str) -> str:
    """DuckDB text of ``text.criteria``."""
    lines = f"list_transform(regexp_split_to_array({section}, {_LINE_BREAK_SQL}), lambda l: {_strip_sql('l')})"
    table = f"list_filter({lines}, lambda l: starts_with(l, '|') AND NOT (ends_with(l, '|') AND translate(l, '|-:' || {_WS_SQL}, '') = ''))"
    cells = (
        f"list_transform({table}[2:], lambda r: list_filter(list_transform(string_split(r, '|'), "
        f"lambda c: {_strip_sql('c')}), lambda c: c <> ''))"
    )
    wide = f"list_filter({cells}, lambda c: len(c) >= 4)"
    ident = "trim(trim(c[1], '`'), " + _WS_SQL + ")"
    return (
        f"list_transform({wide}, lambda c: {{'id': {ident}, 'state': c[2], 'version': c[3], 'description': c[4]}})"
    )


def _null_if_empty_list(e: str) -> str:
    return f"CASE WHEN len({e}) > 0 THEN {e} END"


_BODIES = "(SELECT DISTINCT listing_id, body FROM issue_listings)"

SECTIONS_SQL = f"SELECT listing_id, {section_sql('body', DESCRIPTION)} AS section FROM {_BODIES}"

SUBSECTIONS_SQL = f"SELECT listing_id, {subsection_sql('body', BUSINESS_VALUE)} AS subsection FROM {_BODIES}"

NARRATIVES_SQL = f"""
SELECT listing_id, {narrative_sql('s')} AS narrative
FROM (SELECT listing_id, {section_sql('body', DESCRIPTION)} AS s FROM {_BODIES})
WHERE s IS NOT NULL
"""

BULLETS_SQL = f"""
SELECT listing_id, CAST(i - 1 AS INTEGER) AS bullet_pos, b[i] AS item
FROM (SELECT listing_id, {bullets_sql(section_sql('body', PRECONDITIONS))} AS b FROM {_BODIES}),
     range(1, coalesce(len(b), 0) + 1) t(i)
"""

CRITERIA_ROWS_SQL = f"""
SELECT listing_id, CAST(i - 1 AS INTEGER) AS row_pos, c[i].id AS criterion_id, c[i].state AS state,
       c[i].version AS version, c[i].description AS description
FROM (SELECT listing_id, {criteria_sql(section_sql('body', ACCEPTANCE_CRITERIA))} AS c FROM {_BODIES}),
     range(1, coalesce(len(c), 0) + 1) t(i)
"""


def structure_sql(body: str = "body") -> str:
    """DuckDB select-list text of the four structured fields of ``body``."""
    description = narrative_sql(section_sql(body, DESCRIPTION))
    business = bullets_sql(subsection_sql(body, BUSINESS_VALUE))
    pre = bullets_sql(section_sql(body, PRECONDITIONS))
    crit = criteria_sql(section_sql(body, ACCEPTANCE_CRITERIA))
    return (
        f"nullif({description}, '') AS description, {_null_if_empty_list(business)} AS business_value, "
        f"{_null_if_empty_list(pre)} AS preconditions, {_null_if_empty_list(crit)} AS acceptance_criteria"
    )


STRUCTURED_BODIES_SQL = f"SELECT listing_id, {structure_sql()} FROM {_BODIES}"

_LATEST_BODIES = render.latest_rows_sql()

BODY_COMPLETENESS_SQL = f"""
SELECT org, repo, number, d IS NOT NULL AS has_description, b IS NOT NULL AS has_business_value,
       p IS NOT NULL AS has_preconditions, c IS NOT NULL AS has_criteria,
       CAST((d IS NULL)::INT + (b IS NULL)::INT + (p IS NULL)::INT + (c IS NULL)::INT AS INTEGER) AS missing_count,
       d IS NOT NULL AND b IS NOT NULL AND p IS NOT NULL AND c IS NOT NULL AS complete
FROM (SELECT org, repo, number, s.description AS d, s.business_value AS b, s.preconditions AS p,
             s.acceptance_criteria AS c
      FROM (SELECT org, repo, number, {{{", ".join(f"'{c}': {c}" for c in STRUCTURE_COLUMNS)}}} AS s
            FROM (SELECT org, repo, number, {structure_sql('body')} FROM {_LATEST_BODIES})))
"""

_LATEST_CRITERIA = f"""(
SELECT org, repo, number, c[i].id AS criterion_id, c[i].state AS state
FROM (SELECT org, repo, number, {criteria_sql(section_sql('body', ACCEPTANCE_CRITERIA))} AS c FROM {_LATEST_BODIES}),
     range(1, coalesce(len(c), 0) + 1) t(i))"""

CRITERIA_ID_CONFLICTS_SQL = f"""
SELECT org, repo, number, criterion_id, count(*) AS occurrences, list_sort(list(DISTINCT state)) AS states
FROM {_LATEST_CRITERIA}
GROUP BY org, repo, number, criterion_id
HAVING count(*) >= 2
"""

CRITERIA_STATE_SUMMARY_SQL = f"""
SELECT org, repo, state, count(*) AS criteria, count(DISTINCT (org, repo, number)) AS issues
FROM {_LATEST_CRITERIA}
GROUP BY org, repo, state
"""


# -- history of acceptance criteria across harvested versions ------------------------------

HISTORY_CHANGES = ("added", "removed", "state_changed", "changed")


def body_versions(issue_listings: DataFrame) -> DataFrame:
    """One row per (issue key, updated_at) with the body of that version (the row with the
    latest fetched_at, ties to the smallest listing_id) and the previous version's time."""
    order = F.struct(F.col("fetched_at"), (-F.col("listing_id")).alias("neg_listing_id"))
    versions = issue_listings.groupBy(*KEY, "updated_at").agg(F.max_by("body", order).alias("body"))
    # versions of one issue are its harvested updates: few per key
    previous = F.lag("updated_at").over(Window.partitionBy(*KEY).orderBy("updated_at"))
    return versions.select(*KEY, "updated_at", previous.alias("previous_at"), "body")


def criteria_history(issue_listings: DataFrame) -> DataFrame:
    """Acceptance criteria added, removed or changed between successive versions of each
    issue body.  A criterion is identified by its id within the body (the first row of a
    repeated id counts); 'state_changed' when its state differs, 'changed' when only its
    version or description does."""
    versions = body_versions(issue_listings)
    rows = criteria_rows(versions, [*KEY, "updated_at"])
    per_id = rows.groupBy(*KEY, "updated_at", "criterion_id").agg(
        F.min_by(F.struct("state", "version", "description"), "row_pos").alias("c")
    )
    pairs = versions.where(F.col("previous_at").isNotNull()).select(*KEY, "updated_at", "previous_at")
    new = per_id.join(pairs, [*KEY, "updated_at"]).select(
        *KEY, "updated_at", "previous_at", "criterion_id", F.col("c").alias("new")
    )
    old = per_id.withColumnRenamed("updated_at", "previous_at").join(pairs, [*KEY, "previous_at"]).select(
        *KEY, "updated_at", "previous_at", "criterion_id", F.col("c").alias("old")
    )
    both = new.join(old, [*KEY, "updated_at", "previous_at", "criterion_id"], "full_outer")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old.state").eqNullSafe(F.col("new.state")), "state_changed")
        .when(
            ~F.col("old.version").eqNullSafe(F.col("new.version"))
            | ~F.col("old.description").eqNullSafe(F.col("new.description")),
            "changed",
        )
    )
    return both.select(
        *KEY,
        F.col("updated_at").alias("valid_from"),
        "previous_at",
        "criterion_id",
        change.alias("change"),
        F.col("old.state").alias("old_state"),
        F.col("new.state").alias("new_state"),
    ).where(F.col("change").isNotNull())


CRITERIA_HISTORY_SQL = f"""
WITH versions AS (
  SELECT org, repo, number, updated_at, body,
         lag(updated_at) OVER (PARTITION BY org, repo, number ORDER BY updated_at) AS previous_at
  FROM (SELECT * FROM issue_listings
        QUALIFY row_number() OVER (PARTITION BY org, repo, number, updated_at ORDER BY fetched_at DESC, listing_id) = 1)),
rows AS (
  SELECT org, repo, number, updated_at, i AS row_pos, c[i].id AS criterion_id, c[i].state AS state,
         c[i].version AS version, c[i].description AS description
  FROM (SELECT org, repo, number, updated_at,
               {criteria_sql(section_sql('body', ACCEPTANCE_CRITERIA))} AS c FROM versions),
       range(1, coalesce(len(c), 0) + 1) t(i)),
per_id AS (SELECT * FROM rows
           QUALIFY row_number() OVER (PARTITION BY org, repo, number, updated_at, criterion_id ORDER BY row_pos) = 1),
pairs AS (SELECT org, repo, number, updated_at, previous_at FROM versions WHERE previous_at IS NOT NULL),
new AS (SELECT p.*, n.criterion_id, n.state, n.version, n.description FROM pairs p
        JOIN per_id n ON n.org = p.org AND n.repo = p.repo AND n.number = p.number AND n.updated_at = p.updated_at),
old AS (SELECT p.*, o.criterion_id, o.state, o.version, o.description FROM pairs p
        JOIN per_id o ON o.org = p.org AND o.repo = p.repo AND o.number = p.number AND o.updated_at = p.previous_at)
SELECT * FROM (
  SELECT coalesce(n.org, o.org) AS org, coalesce(n.repo, o.repo) AS repo, coalesce(n.number, o.number) AS number,
         coalesce(n.updated_at, o.updated_at) AS valid_from, coalesce(n.previous_at, o.previous_at) AS previous_at,
         coalesce(n.criterion_id, o.criterion_id) AS criterion_id,
         CASE WHEN o.org IS NULL THEN 'added' WHEN n.org IS NULL THEN 'removed'
              WHEN o.state IS DISTINCT FROM n.state THEN 'state_changed'
              WHEN o.version IS DISTINCT FROM n.version OR o.description IS DISTINCT FROM n.description THEN 'changed'
         END AS change,
         o.state AS old_state, n.state AS new_state
  FROM new n FULL OUTER JOIN old o
    ON n.org = o.org AND n.repo = o.repo AND n.number = o.number AND n.updated_at = o.updated_at
   AND n.criterion_id = o.criterion_id)
WHERE change IS NOT NULL
"""
