"""Structured Streaming versions of the incremental jobs.

Change files of a collection arrive next to its export as
``<export>*.parquet``; each job reads them with the file stream source,
processes every micro-batch with ``foreachBatch`` and keeps its progress in a
checkpoint folder, so a restart resumes after the last committed batch.
Writes inside a batch go to a folder named by the batch id and are
overwritten on replay, so a replayed batch never duplicates rows.
"""
