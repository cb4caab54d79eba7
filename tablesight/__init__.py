"""tablesight: automated analysis of tables and streams on Apache Spark.

Profiles the columns of any table, extracts KPIs, flags data-quality problems,
computes the data behind distribution, correlation and trend charts, retrieves
rows closest to a question, drives caller-supplied language models in batch and
repeats the analysis as new data arrives -- all as DataFrame, Spark SQL and
Structured Streaming jobs that scale with the cluster.
"""

__version__ = "0.1.0"
