"""adlens: Spark-native analytics for real-time-bidding ad logs.

Every public function takes and returns Spark DataFrames (or writes them), so
the caller owns the session, the paths and any credentials.  Sub-packages:

* ``sources``   - readers for the raw log, app catalog, stop words, geocoder answers
* ``functions`` - Column-expression helpers (lenient number parsing, blank tests,
                  geohash cells, device-ID keys, report labels)
* ``operators`` - ingest, funnel reports, tagging, identity resolution, places
* ``sinks``     - JSON, JDBC, delimited text, snapshot and day-partitioned writers
* ``streaming`` - message-stream jobs built on Structured Streaming
* ``plans``     - named end-to-end jobs that read a folder of tables
"""

__version__ = "0.1.0"
