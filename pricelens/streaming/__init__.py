"""Incremental marts over streamed sale lines and quotes.

Sale lines (or quotes) are aggregated per product in Spark's state store,
which the checkpoint makes durable: after a stop or a lost executor the
stream resumes from the last committed batch and every row counts exactly
once. Each batch's changed products are joined with the fixed catalog and
quote statistics and written to a folder named by the batch id; a retried
batch rewrites the same folder, so published output is idempotent. Readers
take, per product, the rows of the latest batch that touched it.

No watermark is needed: state holds one row of running sums per product, so
it is bounded by the catalog, not by time, and late lines are simply added.
"""
