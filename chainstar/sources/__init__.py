"""Reading, writing and publishing tables: schemas, CSV, snapshots, layouts, versions."""
