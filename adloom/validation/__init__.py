"""Validation checks that raw rows must pass to be staged.

Each feed has a `check_*` function that keeps every input row and adds the typed record, `reasons`
(its sorted validation errors) and an `outcome`: 'staged', 'quarantined' for a row-level error,
'refused' if its whole file or batch was rejected, or 'skipped' if it did not yield a record.
"""
