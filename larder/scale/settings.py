"""Session-level size thresholds for choosing execution plans. They never affect exact results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session configuration."""

    key: str
    default: int

    def of(self, rows: DataFrame) -> int:
        """Return the setting's value in the DataFrame's session."""
        return self.in_session(rows.sparkSession)

    def in_session(self, spark: SparkSession) -> int:
        """Return the setting's value in the given session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table.
BROADCAST_BYTES = Setting("spark.larder.broadcastBytes", 64 << 20)
# Maximum size of the search terms that each task may load into a single automaton.
AUTOMATON_BYTES = Setting("spark.larder.automatonBytes", 4 << 20)
# Join keys with more rows than this are salted across several tasks.
HOT_KEY_ROWS = Setting("spark.larder.hotKeyRows", 50_000)
# Result lists with more rows than this are ranked across several tasks.
LIST_ROWS = Setting("spark.larder.listRows", 1_000_000)
# Number of candidates a search scans per request before it starts pruning.
FIRST_PASS_DEPTH = Setting("spark.larder.firstPassDepth", 512)
# Once at most this many candidates remain per core, a search scores them all in a final pass.
LAST_PASS_PAIRS = Setting("spark.larder.lastPassPairs", 100_000)
# Number of vectors on each side of a matrix multiplication.
TILE_ROWS = Setting("spark.larder.tileRows", 2_000)
# Number of products, vectors or queries per search task. Larger inputs use more tasks.
TASK_ROWS = Setting("spark.larder.taskRows", 100_000)
# Number of products per cell of the content index.
CELL_ROWS = Setting("spark.larder.cellRows", 64)
# A streaming output table is compacted once it spans more live directories than this.
LIVE_FOLDERS = Setting("spark.larder.liveFolders", 32)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
WINDOW_LIMIT = Setting("spark.sql.optimizer.windowGroupLimitThreshold", 1_000)


def get_core_count(rows: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return rows.sparkSession.sparkContext.defaultParallelism


def get_task_count(rows: DataFrame) -> int:
    """Return the shuffle partition count for compute-heavy stages, which Spark would otherwise coalesce by size."""
    return max(
        get_core_count(rows), Setting(SHUFFLE_PARTITIONS.key, default=1).of(rows)
    )


def tasks_for(rows: DataFrame, count: int) -> int:
    """Return the number of tasks for ``count`` rows at ``TASK_ROWS`` each, but at least :func:`get_task_count`."""
    return max(get_task_count(rows), -(-count // TASK_ROWS.of(rows)))


def get_pair_budget(rows: DataFrame) -> int:
    """Return the number of candidates the cluster can score in less time than it takes to plan another pass."""
    return LAST_PASS_PAIRS.of(rows) * get_core_count(rows)
