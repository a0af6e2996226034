"""The input tables: Parquet files or folders named ``<table>.parquet`` under one folder."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.sources.store import Store

LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "listeners": "user_id bigint, joined_at timestamp_ntz",
    "songs": "song_id bigint, title string",
    "play_lines": LINES_SCHEMA,
    "play_counts": "line_id bigint, user_id bigint, song_id bigint, play_count double",
    "play_updates": (
        "update_id bigint, user_id bigint, song_id bigint, play_count double,"
        " played_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "ratings": "rating_id bigint, user_id bigint, song_id bigint, rating double",
    "user_vectors": "user_id bigint, play_factors array<double>, rating_factors array<double>",
    "song_vectors": "song_id bigint, play_factors array<double>, rating_factors array<double>",
    "point_lines": LINES_SCHEMA,
    "labeled_points": "point_id bigint, song_id bigint, label double, features array<double>",
    "linear_models": "model_id bigint, weights array<double>",
}

# Dimensions of the vector columns in the tables above.
PLAY_RANK = 40
RATING_RANK = 10
FEATURES = 32


@dataclass(frozen=True)
class Tables:
    """Reads the tables under ``folder`` with their declared schemas.

    If ``shape`` gives listener and song counts, sequential ids from 1 replace those two tables.
    If ``model`` points to a trained model's store, the play vectors are read from there instead.
    """

    spark: SparkSession
    folder: str
    shape: Sequence[int] = ()
    model: str | None = None

    def __post_init__(self) -> None:
        if len(self.shape) not in (0, 2):
            raise ValueError("a shape is a number of listeners and a number of songs")

    def read(self, name: str, location: str | None = None) -> DataFrame:
        """Read the named table with its declared schema, optionally from another ``location``."""
        location = location or f"{self.folder}/{name}.parquet"
        return self.spark.read.schema(SCHEMAS[name]).parquet(location)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream, oldest first, including files that arrive later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # Braces make the path a glob, which can match either a single file or a folder.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    @property
    def listeners(self) -> DataFrame:
        """The ``user_id`` values that define the rows of the play matrix."""
        return self._ids("listeners", "user_id", axis=0)

    @property
    def songs(self) -> DataFrame:
        """The ``song_id`` values that define the columns of the play matrix."""
        return self._ids("songs", "song_id", axis=1)

    @cached_property
    def rank(self) -> int:
        """The length of the stored play model's vectors."""
        first_row = (
            self.model
            and self.play_factors("song").union(self.play_factors("user")).first()
        )
        return len(first_row.factors) if first_row else PLAY_RANK

    def play_factors(self, side: str) -> DataFrame:
        """Return the stored play model's "user" or "song" vectors as ``id, factors``."""
        if self.model:
            return self._trained.read(f"{side}s").select("id", "factors")
        return self._factors(side, "play_factors")

    def rating_factors(self, side: str) -> DataFrame:
        """Return the stored rating model's "user" or "song" vectors as ``id, factors``."""
        return self._factors(side, "rating_factors").where(F.col("factors").isNotNull())

    @cached_property
    def _trained(self) -> Store:
        """The model store, cached so both sides read one version even while training continues."""
        store = Store(self.spark, self.model)
        if "users" not in store or "songs" not in store:
            raise ValueError(f"{self.model} holds no committed model")
        return store

    def _ids(self, name: str, column: str, axis: int) -> DataFrame:
        if self.shape:
            return self.spark.range(1, self.shape[axis] + 1).toDF(column)
        return self.read(name).select(column)

    def _factors(self, side: str, column: str) -> DataFrame:
        return (
            self.read(f"{side}_vectors")
            .select(f"{side}_id", column)
            .toDF("id", "factors")
        )
