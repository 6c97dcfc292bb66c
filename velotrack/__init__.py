"""velotrack: bike-share trip ingestion and reporting on Apache Spark.

The package turns monthly zipped trip exports into a validated, month
partitioned trip table, sets malformed rows aside, and computes daily and
monthly reports over the stored trips.  Everything is expressed with the
DataFrame, SQL and Structured Streaming APIs so that Catalyst plans the work.

Subpackages:

* ``functions`` - column expressions (CSV field splitting, typed parsing,
  calendar keys, object-key names).
* ``sources``   - readers for the bucket listing, ZIP members, staged lines,
  completion markers and JDBC.
* ``operators`` - DataFrame to DataFrame transformations (ingest, reports,
  station, bike and quality analytics, sketches, graph and models).
* ``plans``     - end-to-end jobs: pending-export discovery, storage layout,
  backfill, staging, exports and markers.
* ``streaming`` - Structured Streaming versions of ingest and trip metrics.
"""

__all__ = ["schema"]
