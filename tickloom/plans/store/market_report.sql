WITH snapshots AS {{typed_snapshots}}
SELECT * FROM {{snapshot_labels}}
