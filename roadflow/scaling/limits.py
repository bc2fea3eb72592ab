"""Session settings that limit task and broadcast sizes. They affect performance only, not results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark config setting with a default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default if unset."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Target row count when splitting large groups for sorting.
ROWS_PER_GROUP = IntSetting("spark.roadflow.rowsPerGroup", 100_000)
# Maximum estimated size of a broadcast lookup table.
BROADCAST_BYTES = IntSetting("spark.roadflow.broadcastBytes", 64 * 2**20)
# Salt buckets per hot key in a non-broadcast lookup, or per skewed output partition. Spark may split them further.
SALT_BUCKETS = IntSetting("spark.roadflow.salts", 32)
