"""emberflow: fire-risk detection over sensor streams, and monitoring queries, on Spark.

The package is organised by role:

* ``functions``  -- column-level building blocks (strict JSON, Python-style number
  conversion, reading timestamps, metric series keys).
* ``operators``  -- DataFrame -> DataFrame transformations (parsing readings, the
  threshold rule and abnormal gate, ingest validation, model scoring, JSON encoding,
  image detections, metric time-series operators, JMX relabelling, summaries).
* ``sources``    -- readers and writers for tables, message streams, images and sinks.
* ``plans``      -- whole jobs over a folder of tables, one function per job.
* ``streaming``  -- the same jobs as Structured Streaming queries with checkpoints.
"""

from emberflow.session import configure_session, checkpoint_root

__all__ = ["configure_session", "checkpoint_root"]
__version__ = "0.1.0"
