SELECT * EXCLUDE (snapshot, latest) FROM {segment_snapshots} WHERE snapshot = 'now'
