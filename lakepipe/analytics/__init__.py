"""Reports and models over the event logs, snapshots and tenant lists."""
