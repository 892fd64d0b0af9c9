"""costlake: construction-cost and public-procurement analytics on Spark.

The package turns landed statistical releases (CSV, XLSX, XML, ZIP), web pages
(HTML tables, contractor scripts, inline JSON) and stored procurement tables into
clean price series, keyed tender/award/contractor/company tables, registry links
and a cost table that sets every contract beside the tender price index and the
material prices of its time.

Layout:
  functions/  column expressions (dates, periods, numbers, money, names, labels)
  sources/    readers for landed files, pages and registry responses; sinks
  operators/  reusable DataFrame operators (grids, ranking, merges, matching, graphs)
  plans/      the jobs: each takes (spark, root) and returns a DataFrame
  streaming/  incremental versions of the jobs over Structured Streaming
"""

__version__ = "0.1.0"
