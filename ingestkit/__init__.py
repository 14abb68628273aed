"""ingestkit: stream and file ingestion jobs on Spark DataFrames.

The package reads text line feeds, keyed list queues, topic records, file
trees and record lookups, and turns them into tables with Spark SQL and
Structured Streaming.  Modules:

- ``sources``: typed readers for the ingestion tables, file stores and streams.
- ``functions``: column expressions (tokenizer, time slices, UTF-8, envelopes).
- ``operators``: reusable DataFrame operators (dedupe, top-k, sketches,
  file-system tasks, reachability).
- ``plans``: the batch jobs, one function per report.
- ``streaming``: the streaming jobs, resumable from a checkpoint.
"""

__version__ = "0.1.0"
