"""Jobs over a folder of stored tables.

Each function takes a session and the folder holding ``signal_messages``,
``export_lines`` and ``export_files`` (Parquet), plus the job's parameters,
and returns a lazy DataFrame; jobs that maintain tables also take the
table's location.  The session is pinned to UTC, the zone of the exports.
"""
