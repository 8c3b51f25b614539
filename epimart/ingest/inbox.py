"""Read a folder of delivered files as numbered lines for import and audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epimart.runtime.scratch import stage
from epimart.tables import CSV_LINES


def read_delivered_lines(spark: SparkSession, inbox: str) -> DataFrame:
    """Read the lines of all files in `<inbox>/<target table>/` into the `CSV_LINES` schema.

    file_id is a hash of the file's path and modification time. Large files are read in blocks by
    multiple tasks, so a line's number is its position within its block plus the line count of the
    file's preceding blocks.
    """
    lines = stage(
        spark.read.text(f"{inbox}/*").selectExpr(
            "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS file_id",
            "split_part(_metadata.file_path, '/', -2) AS target_table",
            "_metadata.file_name",
            "_metadata.file_modification_time AS sent_at",
            "value AS line_text",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
        )
    )
    blocks = lines.groupBy("file_id", "block").agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = blocks.select(
        "file_id", "block", (last_line_no - F.col("last_position")).alias("shift")
    )
    numbered_lines = lines.join(offsets, ["file_id", "block"]).withColumn(
        "line_no", F.expr("position + shift")
    )
    return CSV_LINES.conform(numbered_lines)
