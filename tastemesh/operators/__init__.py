"""DataFrame-to-DataFrame transformations.

The operators share a few schemas:

* a *log* has `seq_no, user_id, item_id, rating` and may contain nulls and duplicates;
* *ratings* have `user_id, item_id, rating`, with one finite rating per user and item;
* *interactions* and *pairs* have distinct, non-null `user_id, item_id`;
* *similarities* have `item_a < item_b` and `similarity`, with one row per pair.

An operator that reads its input more than once expects it to be cheap to recompute, such as a
materialized table. Operators eagerly write their own reused intermediates to the checkpoint
directory when called.
"""
