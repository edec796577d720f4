"""docketeer: turn issue-tracker harvests into structured documentation tables with Spark.

The library reads landed API responses (issue listings, comments, timeline events, project
boards and earlier export documents), selects and consolidates documentation issues, resolves
their board statuses and audit trails, extracts structured fields from their Markdown bodies,
and validates and exports the result.  Every operator is a DataFrame-to-DataFrame function.
"""

__version__ = "0.1.0"
