"""Ingest the Sales sheets of workbooks as they are uploaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillstar.functions import alias_columns
from tillstar.functions.totals import total, sum_money
from tillstar.schemas import SALES
from tillstar.scratch import materialize
from tillstar.sinks.tables import AppendTable
from tillstar.sources.workbooks import (
    DecodedWorkbooks,
    WorkbookIdExtractor,
    by_path,
    list_skipped_uploads,
    stream_folder,
    with_digest,
)
from tillstar.streaming.job import StreamJob


class WorkbookIntake(StreamJob):
    """Ingests each distinct workbook once, deduplicating by content regardless of file name.

    `uploads` logs every file received, `verdicts` holds the validation result for each digest, including any
    rejection reason, and `sales` holds the typed rows of the valid workbooks.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.uploads = AppendTable(spark, f"{target}/uploads")
        self.verdicts = AppendTable(spark, f"{target}/verdicts")
        self.sales = AppendTable(spark, f"{target}/sales")

    def catch_up_with_folder(
        self, folder: str, id_extractor: WorkbookIdExtractor = by_path
    ) -> DataFrame:
        """Run `catch_up` on a watched folder, including the empty and hidden files that Spark's file source skips."""
        skipped_df = list_skipped_uploads(self.spark, folder, id_extractor)
        if self.uploads.exists():
            skipped_df = skipped_df.join(
                self.uploads.read(), "workbook_id", "left_anti"
            )
        skipped_df = materialize(with_digest(skipped_df))
        self._land(skipped_df, skipped_df, name=None)
        self.uploads.append(skipped_df.drop("content"))
        return self.catch_up(stream_folder(self.spark, folder, id_extractor))

    def store(self, batch_df: DataFrame, name: str) -> None:
        self.uploads.append(with_digest(batch_df).drop("content"), name)
        self._land(batch_df, self.uploads.read_load(name), name)

    def _land(
        self, files_df: DataFrame, digests_df: DataFrame, name: str | None
    ) -> None:
        """Ingest one file per new digest. Verdicts are written last, so until then a replay selects the same files."""
        new_digests_df = digests_df.groupBy("digest").agg(
            F.min("workbook_id").alias("workbook_id")
        )
        if self.verdicts.exists():
            new_digests_df = new_digests_df.join(
                self.verdicts.read(), "digest", "left_anti"
            )
        new_files_df = files_df.join(new_digests_df, "workbook_id", "left_semi")
        workbooks = DecodedWorkbooks(
            new_files_df, [SALES], keep=lambda df: df.persist()
        )
        try:
            self.sales.append(workbooks.rows(SALES), name)
            self.verdicts.append(workbooks.verdicts(), name)
        finally:
            workbooks.records.unpersist()

    def result(self) -> DataFrame:
        """Return one row per digest with its first upload, upload count, validity and totals of its ingested rows."""
        upload_stats_df = (
            self.uploads.read()
            .groupBy("digest")
            .agg(
                *alias_columns(
                    first_upload=F.min("workbook_id"), upload_count=count("*")
                )
            )
        )
        aggregations = {
            "rows_landed": count("*"),
            "qty": total("qty"),
            "amount": sum_money("amount"),
        }
        return (
            self.verdicts.read()
            .join(
                self.sales.read()
                .groupBy("workbook_id")
                .agg(*alias_columns(**aggregations)),
                "workbook_id",
                "left",
            )
            .fillna(0, list(aggregations))
            .join(upload_stats_df, "digest")
            .select(
                col("first_upload").alias("workbook_id"),
                "upload_count",
                (col("verdict") == "ok").alias("usable"),
                *aggregations,
            )
        )
