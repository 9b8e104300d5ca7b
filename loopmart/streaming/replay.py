"""Replay stored raw readings through a streaming job to initialize or backfill its tables."""

import math
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.streaming.drain import StreamJob, read_raw_stream


def replay(
    raw_df: DataFrame,
    source_dir: str,
    job: StreamJob,
    max_chunks: int = 3,
    newest_first: bool = False,
) -> None:
    """Write all ingest batches to ``source_dir`` in chunks, restarting the job after each chunk.

    ``newest_first`` makes recent results available sooner, for jobs that accept out-of-order data.
    """
    batch_ids = [
        row.ingest_batch_id
        for row in raw_df.select("ingest_batch_id").distinct().collect()
    ]
    batch_ids.sort(reverse=newest_first)
    for chunk in batched(batch_ids, max(1, math.ceil(len(batch_ids) / max_chunks))):
        chunk_df = raw_df.filter(F.col("ingest_batch_id").isin(*chunk)).select(
            *job.columns
        )
        chunk_df.write.mode("append").parquet(source_dir)
        job.consume(read_raw_stream(raw_df.sparkSession, source_dir))
