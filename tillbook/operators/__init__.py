"""Banking business logic as DataFrame transformations. Operators do not publish output.

Operators expect normalised codes, as returned by ``Books.read`` and ``normalise_codes``. Requests
must be deduplicated (``Books.requests``), and entries must have timestamps
(``posting.fill_missing_txn_ts``).
"""
