"""Tables that are updated incrementally as new ratings arrive, instead of being rebuilt.

Every merge is idempotent: replaying a delivery, or retrying after a partial failure, gives the same
tables. A store expects one writer at a time and any number of readers.
"""
