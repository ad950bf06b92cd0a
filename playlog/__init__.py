"""playlog: listening-history analytics on Spark.

Landed streaming-service API pages (recently played, playlist lists,
playlist entries) are flattened, checked for completeness, normalised into
song, album, artist, playlist and play tables, merged into the stored
tables, and analysed: top songs, artists and albums, repeat loops, activity
by day and hour, release-decade profiles, cumulative play curves and ranked
song search.

Subpackages:

* ``sources``   - declared schemas, table readers, page scans and pull checks
* ``functions`` - reusable Column expressions and ordered-scan helpers
* ``operators`` - DataFrame-to-DataFrame jobs (normalise, merge, sync,
  analytics, search)
* ``plans``     - ``(spark, tables_dir)`` entry points that read the stored
  tables and landed pages and run one job each
* ``streaming`` - Structured Streaming versions of the sync jobs
"""

__version__ = "0.1.0"
