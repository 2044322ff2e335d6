"""Batch jobs that write declarations, extracts, exports and incrementally updated totals."""
