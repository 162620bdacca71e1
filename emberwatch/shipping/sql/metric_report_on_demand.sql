SELECT * FROM snapshot_at
