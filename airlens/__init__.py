"""airlens: air-quality analytics on Spark.

Reads particulate-matter sensor snapshots (nested JSON records), cleans and
deduplicates them, scores each reading on a 1-10 air quality index, ranks
countries and clusters by how their air changed, and finds streaks of clean
air.  Every step is a function from DataFrame to DataFrame (or Column to
Column), so the work stays distributed from input to output.

Layout:

* ``airlens.functions``  column expressions: parsing, rounding, AQI bands.
* ``airlens.sources``    schemas, readers of raw records and lines, sinks.
* ``airlens.operators``  reusable DataFrame operators (cleaning, change,
  streaks, histograms, clustering, spatial joins, sketches).
* ``airlens.plans``      end-to-end jobs of ``(spark, folder)`` that read the
  tables of one data folder and return a result DataFrame.
* ``airlens.streaming``  Structured Streaming jobs that keep tables current
  as new snapshot files land.
"""

__version__ = "0.1.0"
