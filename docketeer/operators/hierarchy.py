"""How documentation issues belong together, by the references in their bodies.

A user story has features and a feature has functionalities.  Authors write the link on either side, as
``#12`` or as ``org/repo#12``, so a reference links two issues in both directions, and their types say
which of them is the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import render
from ..sources.listings import KEY
from .activity import latest_doc_issues
from .issues import TYPE_BY_LABEL, issue_type

# From the top: the documentation types in the order in which they contain each other.
LEVELS = [kind for _, kind in TYPE_BY_LABEL]

_NAME = "[A-Za-z0-9._-]"
REFERENCE = rf"(?<!{_NAME}|[/#])(?:{_NAME}+/{_NAME}+)?#[0-9]++(?![A-Za-z_])"


def references(body: Column) -> Column:
    """The distinct references of a text as written, ``#n`` or ``org/repo#n``."""
    return F.array_distinct(F.regexp_extract_all(body, F.lit(REFERENCE), F.lit(0)))


def documentation_hierarchy(issue_listings: DataFrame) -> DataFrame:
    """Type, parents, children and ``problem`` of every typed documentation issue (latest rows).

    ``parents`` and ``children`` are ids of linked issues one level up and down, sorted as text.  A
    functionality belongs to one feature; ``problem`` is 'no_feature' or 'several_features' otherwise.
    References to anything else change nothing."""
    found = issue_listings.withColumn("references", references(F.col("body")))  # the bodies stay where they are
    latest = latest_doc_issues(found, ["labels", "references"])
    typed = latest.select(*KEY, issue_type(F.transform("labels", lambda label: label["name"])).alias("type"), "references").where(F.col("type").isin(*LEVELS))
    level = F.array_position(F.array(*map(F.lit, LEVELS)), F.col("type"))

    name = F.substring_index("reference", "#", 1)
    own = name == ""
    written = typed.select(*[F.col(c).alias(f"from_{c}") for c in KEY], level.alias("from_level"), F.explode("references").alias("reference"))
    targets = written.select(
        F.when(own, F.col("from_org")).otherwise(F.substring_index(name, "/", 1)).alias("org"),
        F.when(own, F.col("from_repo")).otherwise(F.substring_index(name, "/", -1)).alias("repo"),
        F.substring_index("reference", "#", -1).try_cast("bigint").alias("number"),
        "from_level",
        render.issue_id(F.col("from_org"), F.col("from_repo"), F.col("from_number")).alias("from_id"),
        F.struct(*[F.col(f"from_{c}").alias(c) for c in KEY]).alias("from"),
    )
    known = typed.select(*KEY, level.alias("level"))
    links = targets.join(known, KEY).where(F.abs(F.col("level") - F.col("from_level")) == 1)
    # each link is told to both of its ends
    to_target = F.struct(F.struct(*KEY).alias("issue"), F.col("from_id").alias("other"), (F.col("from_level") < F.col("level")).alias("up"))
    to_source = F.struct(F.col("from").alias("issue"), render.issue_id(*map(F.col, KEY)).alias("other"), (F.col("from_level") > F.col("level")).alias("up"))
    ends = links.select(F.explode(F.array(to_target, to_source)).alias("end")).select("end.issue.*", "end.other", "end.up")
    related = ends.groupBy(*KEY).agg(
        F.array_sort(F.collect_set(F.when(F.col("up"), F.col("other")))).alias("parents"),
        F.array_sort(F.collect_set(F.when(~F.col("up"), F.col("other")))).alias("children"),
    )
    none = F.array().cast("array<string>")
    rows = typed.drop("references").join(related, KEY, "left")
    rows = rows.withColumns({"parents": F.coalesce("parents", none), "children": F.coalesce("children", none)})
    problem = F.when(F.size("parents") == 0, "no_feature").when(F.size("parents") > 1, "several_features")
    return rows.select(*KEY, "type", "parents", "children", F.when(F.col("type") == LEVELS[-1], problem).alias("problem"))


# -- reference SQL (DuckDB) ---------------------------------------------------------------
# Its patterns cannot look around, so separators are doubled: one ends a reference, one starts the next.

HIERARCHY_SQL = f"""
WITH issues AS (
  SELECT org, repo, number, body, CASE WHEN list_contains(n, 'DocumentedUserStory') THEN 1
         WHEN list_contains(n, 'DocumentedFeature') THEN 2 WHEN list_contains(n, 'DocumentedFunctionality') THEN 3 END AS level
  FROM (SELECT *, list_transform(labels, lambda x: x.name) AS n
        FROM {render.latest_rows_sql(where=f"list_contains({render.DOC_LABELS_SQL}, query_label)")})),
refs AS (
  SELECT org, repo, number, level, unnest(regexp_extract_all(
    ' ' || regexp_replace(body, '([^A-Za-z0-9._/#-])', '\\1\\1', 'g') || ' ',
    '[^A-Za-z0-9._/#-]((?:[A-Za-z0-9._-]+/[A-Za-z0-9._-]+)?#[0-9]+)(?:[^A-Za-z0-9_])', 1)) AS ref
  FROM issues WHERE level IS NOT NULL),
links AS (
  SELECT r.org, r.repo, r.number, r.level, i.org AS o, i.repo AS p, i.number AS n, i.level AS l
  FROM refs r JOIN issues i ON i.number = TRY_CAST(split_part(ref, '#', 2) AS BIGINT)
   AND i.org = CASE WHEN ref[1] = '#' THEN r.org ELSE split_part(ref, '/', 1) END
   AND i.repo = CASE WHEN ref[1] = '#' THEN r.repo ELSE split_part(split_part(ref, '#', 1), '/', 2) END
  WHERE abs(i.level - r.level) = 1),
ends AS (
  SELECT org, repo, number, o || '/' || p || '#' || n AS other, l < level AS up FROM links
  UNION SELECT o, p, n, org || '/' || repo || '#' || number, level < l FROM links),
sets AS (
  SELECT i.org, i.repo, i.number, i.level,
         coalesce(list_sort(list(DISTINCT other) FILTER (WHERE up)), []) AS parents,
         coalesce(list_sort(list(DISTINCT other) FILTER (WHERE NOT up)), []) AS children
  FROM issues i LEFT JOIN ends e ON e.org = i.org AND e.repo = i.repo AND e.number = i.number
  WHERE i.level IS NOT NULL GROUP BY ALL)
SELECT org, repo, number, ['UserStoryIssue', 'FeatureIssue', 'FunctionalityIssue'][level] AS type, parents, children,
       CASE WHEN level = 3 AND len(parents) = 0 THEN 'no_feature' WHEN level = 3 AND len(parents) > 1 THEN 'several_features' END AS problem
FROM sets
"""
