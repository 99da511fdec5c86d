"""Operators that Spark lacks, or whose built-in versions bottleneck on one task under key skew."""
