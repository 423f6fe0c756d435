"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""
