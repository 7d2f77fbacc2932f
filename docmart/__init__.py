"""docmart: turn crawled JSON documents into warehouse tables and marts with Spark.

The package is organised by what the code does:

* ``functions``  column expressions: JSON value rules, resource-URL ids.
* ``sources``    readers and writers: recorded API responses, landing files,
                 JSON-array files, the paged REST data source.
* ``operators``  DataFrame-to-DataFrame steps: shredding, guards, surrogate
                 keys, marts, data-quality reports, sketches.
* ``plans``      whole jobs over a folder of tables: crawl, ingest, load,
                 refresh, publish.
* ``streaming``  the same loads as restartable Structured Streaming queries.

``python -m docmart --list`` names every job; ``python -m docmart JOB FOLDER``
runs one over a folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
