"""Text file reader whose line numbers are independent of how Spark splits the files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    when,
)

from tillgate.functions.text import unescape_path
from tillgate.operators.joins import materialize_lookup
from tillgate.session import batched_listing, materialize

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_numbered_lines(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Read the UTF-8 files under ``folder`` as ``path``, ``line_no`` (1-based) and ``line``.

    Lines are split on LF only, so carriage returns are preserved. Lines are numbered within each
    file block, then offset by a running total of the per-block line counts. No task processes
    more than one block's worth of a file.
    """
    with batched_listing(spark):
        text_df = spark.read.text(
            folder, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
        )
    # Materialize the scan so that both uses below see the same nondeterministic counter values.
    lines_df = materialize(
        text_df.select(
            col("_metadata.file_path").alias("address"),
            col("_metadata.file_size").alias("file_size"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("counter"),
            (octet_length("value") + 1).alias("line_size"),
            make_valid_utf8("value").alias("line"),
        )
    )

    file_window = Window.partitionBy("address")
    cumulative_lines = F.sum("lines").over(file_window.orderBy("block"))
    # The reader strips a leading BOM. Detect it by comparing total line bytes with the file size.
    has_bom = F.sum("bytes").over(file_window) < col("file_size")
    blocks_df = (
        lines_df.groupBy("address", "file_size", "block")
        .agg(
            count("*").alias("lines"),
            F.sum("line_size").alias("bytes"),
            F.max("counter").alias("last_counter"),
        )
        .select(
            "address",
            "block",
            unescape_path(col("address")).alias("path"),
            (cumulative_lines - col("last_counter")).alias("shift"),
            has_bom.alias("had_mark"),
        )
    )

    line_no = col("counter") + col("shift")
    line = when(
        col("had_mark") & (line_no == 1), concat(lit(_BYTE_ORDER_MARK), "line")
    ).otherwise(col("line"))
    # Every line matches a block. The left join only ensures that the lines are never broadcast.
    return lines_df.join(
        materialize_lookup(blocks_df), ["address", "block"], "left"
    ).select("path", line_no.alias("line_no"), line.alias("line"))
