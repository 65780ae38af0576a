"""Models trained on the transaction log."""
