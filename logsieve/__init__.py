"""logsieve: web access-log analytics and anomaly detection on Spark.

The package turns raw access-log lines into typed request records, counts
responses, learns normal traffic with k-means and flags requests that lie far
from their cluster centre. It also ships, folds, routes and retrieves log
documents, in batch and in Structured Streaming.

Layout:

* ``functions``  -- column expressions (parsing patterns, scores, alert text).
* ``sources``    -- table, text and search-response readers; the routed store.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- end-to-end jobs over a folder of tables.
* ``streaming``  -- Structured Streaming jobs.
"""

__version__ = "0.1.0"
