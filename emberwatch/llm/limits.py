"""Size limits for the work done by a single task. They affect query plans, never results."""

# Maximum estimated size of a broadcast table, in bytes. Larger tables use a shuffle join.
BROADCAST_BYTES = 32 << 20

# Bytes of text tokenized at once, small enough to fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Maximum edges for labelling connected components in one task. Larger graphs are contracted first.
TASK_EDGES = 1_000_000

# Maximum texts and bytes per block of a candidate neighbourhood. A task compares two blocks at a time.
BLOCK_TEXTS = 500
BLOCK_BYTES = 4 << 20

# Bytes of text per partial n-gram count before a shuffle, and partial counts merged at once after it.
COUNTING_BYTES = 8 << 20
MERGED_PARTS = 512
