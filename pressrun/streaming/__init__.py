"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts after the last committed micro-batch.  Sinks are exactly-once in one
of three ways:

* the file sink's own commit log (raw zone appends);
* ``foreachBatch`` writes that replace partitions keyed by the micro-batch id
  (a replayed micro-batch rewrites the same partitions);
* ``foreachBatch`` merges that are idempotent by construction (keeping the
  lowest position per key, adding only names not yet stored).

State that must outlive a micro-batch lives in the tables themselves (per-date
partitions touched only by micro-batches carrying those dates) or in Spark's
checkpointed state store (running aggregates).
"""
