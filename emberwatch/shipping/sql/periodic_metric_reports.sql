SELECT * FROM periodic_snapshots
