"""DataFrame utilities that preserve parallelism under heavy key skew."""
