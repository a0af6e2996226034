"""Spark session settings that force small tables through the code paths for very large ones."""

from tastegrid.runtime import limits

NO_BROADCAST_CONF = {
    limits.BROADCAST_BYTES: "0",
    limits.TILE_ROWS: "24",
    limits.LISTENERS_PER_TASK: "40",
    limits.IDS_PER_PARTITION: "30",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
