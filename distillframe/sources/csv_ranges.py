"""Split large CSV files at record boundaries without a sequential scan.

A line feed ends a record if and only if an even number of quotes precede it in the file. Each block
is scanned for its quote count and its first line feed at each quote parity. A running sum of the
counts then determines which of the two line feeds is a record boundary (Ge et al., SIGMOD 2019).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lead,
    least,
    lit,
    raise_error,
    sequence,
    when,
)

from distillframe.sources.files import FileListing, read_ranges

# Maximum string length the JVM supports regardless of character encoding.
_LONGEST_RANGE = (1 << 30) - 64
_HEADER_PREFIX_BYTES = "\N{ZERO WIDTH NO-BREAK SPACE}\r\n".encode()


def record_ranges(listing: FileListing, block_bytes: int) -> DataFrame:
    """Split the listed files larger than `block_bytes` into record-aligned byte ranges of about that size.

    A record too large for a single task fails the job with an error that includes the file path.
    """
    files = listing.files
    size = col("size")
    offset = col("offset")
    blocks = (
        files.where(size > block_bytes)
        .withColumn(
            "offset",
            explode(sequence(offset, size - 1, lit(block_bytes).cast("bigint"))),
        )
        .withColumns(
            {"file_size": size, "size": least(size - offset, lit(block_bytes))}
        )
    )
    scan_udf = arrow_udf(
        _scan_block_boundaries,
        "struct<quotes: bigint, after_even: bigint, after_odd: bigint>",
    )
    scanned_blocks = (
        read_ranges(blocks, listing.tasks)
        .withColumn("block", scan_udf("bytes"))
        .drop("bytes")
    )

    file_window = Window.partitionBy("uri").orderBy("offset")
    quotes_before = F.sum("block.quotes").over(file_window) - col("block.quotes")
    boundary_offset = when(quotes_before % 2 == 0, col("block.after_even")).otherwise(
        col("block.after_odd")
    )
    range_starts = scanned_blocks.withColumn(
        "offset", when(offset == 0, 0).otherwise(offset + boundary_offset)
    )
    length = coalesce(lead("offset").over(file_window), "file_size") - offset
    length_error = raise_error(
        concat(
            lit("A record is too long to hold, or has an unclosed quote, in "), "path"
        )
    )
    validated_length = when(length <= _LONGEST_RANGE, length).otherwise(length_error)
    ranges = range_starts.where(offset < col("file_size")).withColumn(
        "size", validated_length
    )
    return ranges.select(*files.columns)


def _scan_block_boundaries(blocks: pa.Array) -> pa.Array:
    """Return each block's quote count and the offsets after its first line feed at even and at odd quote parity.

    Leading empty lines in a block are ignored so that a file's first range always includes the header.
    """
    results = []
    for block in blocks:
        data = np.frombuffer(block.as_buffer(), np.uint8)
        quotes, line_feeds = np.flatnonzero(data == ord('"')), np.flatnonzero(
            data == ord("\n")
        )
        line_feeds = line_feeds[
            line_feeds >= len(data) - len(block.as_py().lstrip(_HEADER_PREFIX_BYTES))
        ]
        parities = np.searchsorted(quotes, line_feeds) % 2
        results.append(
            (
                len(quotes),
                *(
                    next(iter(line_feeds[parities == parity] + 1), None)
                    for parity in (0, 1)
                ),
            )
        )
    return pa.array(
        results,
        pa.struct(dict.fromkeys(("quotes", "after_even", "after_odd"), pa.int64())),
    )
