"""Spark jobs that ingest archived developer-survey snapshots.

A survey export lands as a ZIP archive holding two CSV members: the question
catalogue and the response export. The package picks and validates archives,
unpacks them on executors, reads their CSV members by header name, selects the
developer cohort and loads the question and response tables, in batch or as an
incremental Structured Streaming refresh. It also ships the analytics and data
quality reports a team runs over the staged snapshots and the loaded table.

Subpackages:

* ``functions``  Column expressions: phrase matching, text rendering, stamps.
* ``sources``    Landing area listing, archive extraction, CSV member scans.
* ``operators``  DataFrame operators: cohort selection, serial ids, conflict
                 skipping, length limits, snapshot comparison.
* ``sinks``      Table targets with all-or-nothing appends and overwrites.
* ``plans``      The jobs themselves, each a function of (spark, tables_dir).
* ``streaming``  The incremental refresh over newly landed archives.
"""
