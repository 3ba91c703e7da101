"""lyceum: education-centre analytics on Apache Spark.

The library works on one DataFrame per table (accounts, courses, groups,
enrolments, timetables, grades, payments).  Every job is a plain function
from DataFrames to a DataFrame, so Catalyst sees the whole plan: filters and
column pruning reach the Parquet scans, aggregations run map-side first, and
joins are chosen by the optimizer (broadcast only for the bounded timetable
dimension).

Packages:

* ``functions``  column expressions shared by the jobs (rounding, parsing, hashing)
* ``sources``    reading and writing tables, CSV and roster ingestion
* ``operators``  generic relational building blocks (dense ids, merges, deletes, graphs)
* ``plans``      the reports, integrity checks, table changes and derivation jobs
* ``streaming``  Structured Streaming versions of the feed-driven jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
