"""Limits on how much data a task processes per key. They affect query plans, never results."""

# Rows of one key that are sorted or processed sequentially as one chunk.
CHUNK_ROWS = 200_000

# Wide rows that one task sorts or deduplicates, across any number of keys.
TASK_ROWS = 150_000

# Maximum updates of one series collected into an array; denser time ranges are counted in bins.
ARRAY_VALUES = 1_000_000

# Metrics per side of a correlation matrix tile.
TILE_METRICS = 128

# Failed stages whose downstream stages are traversed by one task.
SEARCH_SOURCES = 64

# Maximum chunk boundaries, file offsets or series to broadcast. Larger sets use a shuffle join.
BROADCAST_ENTRIES = 500_000

# Bytes of a bulk request body stored per row. Larger bodies are split across rows.
PIECE_BYTES = 4 << 20
