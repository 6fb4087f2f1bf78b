"""Partitioning sizes and tuning thresholds, read from the Spark session configuration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    """An integer setting in the session configuration."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Approximate hot key threshold. Smaller keys are never split across tasks or excluded from a join.
HOT_KEY_ROWS = Setting("spark.corate.hotKeyRows", 2_000)

# Rows on each side of one tile of a many-to-many join.
TILE_ROWS = Setting("spark.corate.tileRows", 512)

# Average ratings per block when fitting a factor model. Each task holds one block in memory.
CELLS_PER_BLOCK = Setting("spark.corate.cellsPerBlock", 4_000_000)

# Minimum rating count at which related ids are co-located in the same blocks before fitting.
REGROUPED_CELLS = Setting("spark.corate.regroupedCells", 1_000_000)

# Vectors per leaf in the nearest-neighbor search.
VECTORS_PER_LEAF = Setting("spark.corate.vectorsPerLeaf", 512)

# If a set of popular items has more distinct rating patterns than this, the search for the most
# correlated users traverses a tree instead of scoring every pattern.
COHORT_CLASSES = Setting("spark.corate.cohortClasses", 512)

# The correlated-user search excludes up to eight popular items per user from its join. This limit
# applies instead when more than eight items are rated by a large share of all users.
MAX_TAIL_LENGTH = Setting("spark.corate.longestTail", 24)

# Maximum lines per part when restoring an archived file.
LINES_PER_PART = Setting("spark.corate.linesPerPart", 1_000_000)

# Broadcast threshold, in blocks, for the text file summary (a few numbers per block). With 128 MB
# blocks, the default covers 256 TB of text.
BROADCAST_BLOCKS = Setting("spark.corate.broadcastBlocks", 2_000_000)
