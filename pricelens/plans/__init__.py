"""Composed plans: the storage-touching jobs and the named queries built on them."""
