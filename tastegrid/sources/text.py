"""Read and write headerless text files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators.numbering import number_runs, row_index_in_partition
from tastegrid.runtime.scratch import materialize

Parser = Callable[[DataFrame], DataFrame]


def scan_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a file, folder or glob as ``line_id, file_name, line``, splitting on line feeds only.

    At this stage ``line_id`` is the line's position in its file split, as input to ``number_runs``.
    """
    # Spark URI-encodes file names but leaves "+" literal, so escape it before decoding.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "run"
    )
    return spark.read.text(location, lineSep="\n").select(
        F.struct(file_split, row_index_in_partition()).alias("line_id"),
        file_name.alias("file_name"),
        F.col("value").alias("line"),
    )


def read_lines(
    spark: SparkSession, location: str, parse: Parser = lambda lines: lines
) -> DataFrame:
    """Read lines, apply ``parse`` and materialize the result so it is computed only once.

    ``line_id`` is sequential from 1 across files in name order, regardless of input splits.
    """
    return number_runs(
        materialize(parse(scan_lines(spark, location))), "line_id", first=1
    )


def write_lines(lines: DataFrame, location: str) -> None:
    """Write one column of lines to a new folder, one file per partition, in partition order."""
    lines.write.option("maxRecordsPerFile", 0).text(location)
