"""lakeworks: lakehouse data jobs for weather series, film catalogues and personal data on Spark.

The library is a set of DataFrame -> DataFrame operators (``lakeworks.operators``), column
expressions (``lakeworks.functions``), readers and writers (``lakeworks.sources``,
``lakeworks.sinks``), Structured Streaming jobs (``lakeworks.streaming``) and named jobs that
wire them to the raw tables (``lakeworks.plans``).  Everything is expressed with the public
DataFrame / SQL API so Catalyst plans and Tungsten executes the work.
"""

__version__ = "0.1.0"
