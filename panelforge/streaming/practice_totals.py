"""Keep practice-year spending totals current as extract files arrive.

A Structured Streaming query watches a landing folder of spending-line files.
Each micro-batch is merged into the versioned totals table of
:mod:`panelforge.streaming.merge` under the batch id as version number:

* the streaming checkpoint records which files each batch id covered, so a
  restarted query replays exactly the unfinished batch;
* a replayed batch whose version is already committed is skipped, so
  nothing is counted twice;
* line ids merged by earlier versions are ignored, so a re-delivered line
  counts once however late it arrives.  No watermark drops late lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.sources.tables import SCHEMAS
from panelforge.streaming.merge import YEAR_KEYS, VersionedTotals, strict_view, yearly_keyed


def run_practice_totals_stream(
    spark: SparkSession,
    landing: str,
    state_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Consume every file now in ``landing`` and return the current totals.

    Files are taken oldest first, ``files_per_batch`` per micro-batch; the
    query stops when it has caught up (``availableNow``) and can be started
    again later with the same ``checkpoint`` to pick up new files.
    """
    table = VersionedTotals(spark, state_root, YEAR_KEYS)
    stream = (
        spark.readStream.schema(SCHEMAS["spend_lines"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(yearly_keyed(batch), int(batch_id))

    query = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    totals = table.totals()
    if totals is None:
        return spark.createDataFrame([], "practice_code string, year int, cost double, items double, quantity double")
    return strict_view(totals, YEAR_KEYS)
