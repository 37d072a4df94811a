"""callscope: call-record analytics on Apache Spark.

Reads telephone signalling exports (one row per call-control message), checks
and types them, and answers caller-level questions: how many calls each
calling number started over nested calendar-month periods, monthly totals,
traffic profiles, data-quality audits of the export files, call-graph
analyses and streaming versions of the main reports.

Everything is expressed with the DataFrame API so that Catalyst prunes
columns, pushes filters into the scan and plans partial aggregation before
every shuffle.  Sub-packages:

* ``functions`` -- column expressions (period boundaries, call predicate,
  line tokenizing and strict value parsing).
* ``sources``   -- readers for the message, line and manifest tables and the
  strict CSV export reader; the single-file CSV sink.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- jobs over a folder of tables, each returning a DataFrame
  or writing a table.
* ``streaming`` -- Structured Streaming jobs over arriving export files.
"""

__version__ = "0.1.0"
