"""terracat: geospatial catalog analytics on Spark.

Feature, sensor, trajectory, raster, request-log and outbox tables are processed
with DataFrame expressions that Spark plans and runs: JSON property predicates,
bounding-box and point-in-polygon filters, temporal validity, enrichment joins,
term/grid/date aggregations, tile assignment, versioned writes, row-level access
filters, text search and Structured Streaming jobs.
"""

__version__ = "0.1.0"
