"""Read and publish the bank's tables."""
