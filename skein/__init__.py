"""skein: Spark jobs that turn raw insurance plan files, a mixed member file and a chat topic into clean tables.

Subpackages: ``functions`` (column expressions), ``sources`` (line, CSV and
chat record parsing), ``operators`` (frame marking, lookup joins, layout),
``sinks`` (file, table, database and search-index publication), ``plans``
(the queries and whole jobs) and ``streaming`` (Structured Streaming jobs
and the keyed snapshot store).
"""
