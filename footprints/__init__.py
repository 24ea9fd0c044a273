"""footprints: Spark jobs for web access logs, comment archives and message feeds.

The library is a set of plain ``DataFrame -> DataFrame`` transforms and ``Column``
builders, grouped by role:

* ``sources``   readers that turn raw inputs (log lines, JSON lines, XML manifests,
                CSV lines, file listings, partitioned Parquet) into typed frames
* ``functions`` column expressions (visitor ids, log times, calendar labels, paths)
                and the SQL-callable enrichment functions
* ``operators`` joins, lookups, aggregations and reports built from the above
* ``sinks``     table, Parquet and CSV writers with replace / create-once semantics
* ``streaming`` Structured Streaming jobs (log ingestion, hourly counts, the relay)
* ``plans``     end-to-end jobs that read the named input tables from a folder

Every job is expressed with the DataFrame API so that Catalyst prunes columns,
pushes filters into the Parquet scans and plans partial aggregation.
"""

__version__ = "0.1.0"
