"""Column functions that render identifiers, times and file names as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a file name may not carry: < > : " / | ? * # { } ( ) and the backtick.
UNSAFE_NAME_CHARACTERS = '<>:"/|?*#{}()`'


def repository_id(org: Column, repo: Column) -> Column:
    """``org/repo``; null when either part is null."""
    return F.concat(org, F.lit("/"), repo)


def issue_id(org: Column, repo: Column, number: Column) -> Column:
    """``org/repo#number``; null when any part is null."""
    return F.concat(org, F.lit("/"), repo, F.lit("#"), number.cast("string"))


def split_repository_id(repository: Column) -> tuple[Column, Column]:
    """Split ``org/repo`` back into its parts; both are '' unless there are exactly two."""
    parts = F.split(repository, "/", -1)
    two = F.size(parts) == 2
    org = F.when(two, F.get(parts, 0)).otherwise(F.lit(""))
    repo = F.when(two, F.get(parts, 1)).otherwise(F.lit(""))
    return org, repo


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text with UTC offset, ``2025-01-02T03:04:05+00:00``.

    A six-digit fraction goes before the offset only when the microseconds are non-zero.
    Null stays null; the session time zone must be UTC (see ``session.use_utc``).
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(
        F.lit("")
    )
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))


def iso_utc_or_empty(ts: Column) -> Column:
    """As ``iso_utc`` but '' for a missing time, as issue records render it."""
    return F.coalesce(iso_utc(ts), F.lit(""))


def safe_name(text: Column) -> Column:
    """A file-system-safe name: unsafe characters deleted, dot runs and space runs collapsed,
    spaces turned into underscores.  Idempotent; tabs and backslashes are kept."""
    cleaned = F.translate(text, UNSAFE_NAME_CHARACTERS, "")
    cleaned = F.regexp_replace(cleaned, r"\.{2,}", ".")
    return F.regexp_replace(cleaned, " +", "_")


# -- DuckDB renderings of the same rules, used by the reference SQL of the queries --------

DOC_LABELS_SQL = "['DocumentedUserStory', 'DocumentedFeature', 'DocumentedFunctionality']"


def iso_utc_sql(ts: str) -> str:
    """DuckDB expression for ``iso_utc`` of the TIMESTAMPTZ expression ``ts``."""
    micros = f"(epoch_us({ts}) % 1000000)"
    return (
        f"(strftime({ts} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')"
        f" || CASE WHEN {micros} <> 0 THEN '.' || lpad(CAST({micros} AS VARCHAR), 6, '0') ELSE '' END"
        " || '+00:00')"
    )


def iso_utc_or_empty_sql(ts: str) -> str:
    """DuckDB expression for ``iso_utc_or_empty``."""
    return f"coalesce({iso_utc_sql(ts)}, '')"


def latest_rows_sql(source: str = "issue_listings", where: str = "TRUE") -> str:
    """DuckDB subquery: one listing row per issue key, latest fetched_at, ties to the
    smallest listing_id."""
    return (
        f"(SELECT * FROM {source} WHERE {where} "
        "QUALIFY row_number() OVER (PARTITION BY org, repo, number ORDER BY fetched_at DESC, listing_id) = 1)"
    )
