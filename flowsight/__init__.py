"""flowsight: Spark-native analytics for labelled network-flow data.

The package ingests raw sensor CSV files into a typed flow table, profiles
flows, draws exact stratified samples, trains and evaluates intrusion
classifiers with MLlib, and forecasts hourly attack counts per series.  Every
operator takes and returns Spark DataFrames and runs on the whole table.

Subpackages:

* ``functions``  column expressions shared by operators (labels, names, times)
* ``sources``    table readers, the landing-area CSV parser and sinks
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``streaming``  Structured Streaming ingest of landed files
* ``plans``      end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
