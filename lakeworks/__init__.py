"""lakeworks: a PySpark library for a layered film data lake and its side analyses.

Raw feeds and files are landed in a dated raw zone, typed into a partitioned
trusted zone, and modelled as a refined star schema. Every operator is a plain
function from DataFrames to a DataFrame built on Spark SQL expressions, so
Catalyst can push filters into scans, prune columns and plan the shuffles.

Subpackages:

* ``sources``   - readers and writers for the lake zones and catalog tables
* ``functions`` - column-level helpers (casts, dates, labels, hashes, random draws)
* ``operators`` - table-level building blocks (filters, joins, aggregates, ranking)
* ``plans``     - the pipelines and analyses composed from them
* ``streaming`` - incremental loads with Structured Streaming
"""

__version__ = "0.1.0"
