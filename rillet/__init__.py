"""Spark-native jobs for message, log and sensor streams.

Every job is a function from DataFrame to DataFrame built from Spark SQL
expressions, so the same code runs on landed tables and on Structured
Streaming micro-batches.  Sub-packages:

* ``sources``   – readers for landed tables, directories, sockets and Kafka
* ``functions`` – column expressions shared by the jobs (tokens, UTF-8, time)
* ``operators`` – the jobs themselves (words, logs, events, telemetry, models)
* ``sinks``     – console previews, bulk-index files, JDBC tables, text folders
* ``plans``     – ready-made jobs over the standard tables, keyed by table folder
* ``streaming`` – micro-batch runners with checkpoints and idempotent outputs
"""

__version__ = "0.1.0"
