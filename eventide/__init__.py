"""eventide: an event, change-capture, quality and retrieval platform on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, shared by batch and Structured Streaming, with I/O at the edges:

* ``sources``    read topics, relational tables and documentation trees
* ``operators``  decode, validate, upsert, model, check, measure and retrieve
* ``sinks``      serving tables, day-partitioned history, marts, scan results
* ``streaming``  the restartable event and change-capture jobs
* ``plans``      ready-made jobs over a folder of input tables
"""

__version__ = "0.1.0"
