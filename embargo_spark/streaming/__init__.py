"""Structured Streaming versions of consolidation and of the monthly rollup.

Both write each micro-batch into its own partition of a state table with
dynamic partition overwrite, keyed by the batch id.  Spark replays a batch
with the same id after a failure, so a replay overwrites its own partition:
no row is lost or counted twice, and a restart resumes from the checkpoint.
Whole-table rules (rare values, distinct defendants) are evaluated when the
state is read, so late rows update the months they belong to.
"""
