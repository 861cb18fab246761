"""Ingest delivered feed files as a stream.

Deliveries land in a folder as Parquet files of feed lines (feed_file,
line_no, delivered_at, line), one file per delivery. A file stream over the
folder hands each micro-batch to :func:`ingest_batch`, which

1. removes exact repeats within the batch and lines already taken in an
   earlier batch, so a file delivered twice is taken once and one that lands
   in several parts is taken whole,
2. parses every line by its file's header and types it,
3. appends clean records to ``<output>/clean/batch_id=N`` and rejected
   records, with their reasons, to ``<output>/quarantine/batch_id=N``,
4. records the lines it took, with each file's header, in ``<output>/files/batch_id=N``.

Progress lives in the stream's checkpoint, so a restart neither loses nor
repeats a file. A batch that is replayed after a failure finds its own
commit marker and writes nothing twice; downstream streams that read the
clean folder therefore see each record once. The files table is written
last, so it marks a batch as done.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators.cleaning import (
    cast_review_types,
    fill_missing_votes,
    invalid_reasons,
    is_valid,
    select_review_columns,
    with_helpfulness,
    with_sentiment,
)
from reviewlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, FEED_SCHEMA, REVIEW_COLUMNS
from reviewlens.sources.deliveries import located_lines, number_lines, positioned_lines
from reviewlens.sources.feed import distinct_lines, parse_lines

FEED_KEYS = ("feed_file", "line_no", "delivered_at")
CLEAN_RECORD_COLUMNS = FEED_KEYS + CLEAN_COLUMNS


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one ingest: clean records, quarantine, taken files, checkpoint."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def files(self) -> str:
        return f"{self.root}/files"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _readable(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet table.

    Spark moves a job's files into the target folder only when the job
    commits, so a folder left by a failed attempt has no readable files.
    """
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def parse_anomalies() -> F.Column:
    """Parse problems of a record line, as reason names."""
    return F.filter(
        F.array(
            F.when(F.col("unclosed_quote"), F.lit("unclosed_quote")),
            F.when(F.col("field_count") < F.col("header_width"), F.lit("too_few_fields")),
            F.when(F.col("field_count") > F.col("header_width"), F.lit("too_many_fields")),
        ),
        lambda r: r.isNotNull(),
    )


def split_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean records and quarantined records of de-duplicated feed lines.

    Clean records carry feed_file, line_no, delivered_at and the clean
    columns. Quarantined records carry feed_file, line_no, delivered_at,
    the raw line and the reasons it was rejected.
    """
    parsed = parse_lines(lines, keep=("delivered_at", "line")).where("is_record")
    extra = FEED_KEYS + ("line", "field_count", "header_width", "unclosed_quote")
    typed = cast_review_types(select_review_columns(parsed, REVIEW_COLUMNS, keep=extra))
    flagged = typed.withColumn("_valid", is_valid())
    clean = with_sentiment(with_helpfulness(fill_missing_votes(flagged.where("_valid")))).select(*CLEAN_RECORD_COLUMNS)
    rejected = flagged.where(~F.col("_valid")).select(
        *FEED_KEYS, "line", F.concat(invalid_reasons(), parse_anomalies()).alias("reasons")
    )
    return clean, rejected


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    """Process one micro-batch of landed feed lines (see module docstring)."""
    marker = f"{paths.files}/batch_id={batch_id}"
    if _readable(spark, marker):
        return
    lines = distinct_lines(batch)
    headed = lines
    if _readable(spark, paths.files):
        taken = spark.read.parquet(paths.files).where(F.col("batch_id") < batch_id).select(*FEED_KEYS, "line")
        lines = lines.join(taken.select("feed_file", "line_no"), ["feed_file", "line_no"], "left_anti")
        headers = taken.where("line_no = 1").join(lines.select("feed_file").distinct(), "feed_file", "left_semi")
        headed = lines.unionByName(headers)
    clean, rejected = split_records(headed)
    # A replay after a failure keeps whatever that batch already committed
    # (its content is the same) and only writes what is missing.
    for table, folder in ((clean, paths.clean), (rejected, paths.quarantine)):
        target = f"{folder}/batch_id={batch_id}"
        if not _readable(spark, target):
            table.write.mode("overwrite").parquet(target)
    header = F.when(F.col("line_no") == 1, F.col("line")).alias("line")
    lines.select(*FEED_KEYS, header).write.mode("overwrite").parquet(marker)


def start_feed_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
    landing_format: str = "lines",
):
    """Start the ingest stream; returns the running ``StreamingQuery``.

    ``landing_format`` is ``"lines"`` for Parquet files of feed lines, or
    ``"tsv"`` for the delivered tab-separated files themselves, numbered by
    line as they are read (a micro-batch always holds whole files).
    """
    paths = IngestPaths(output_dir.rstrip("/"))
    if landing_format == "tsv":
        stream = located_lines(spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(landing_dir), landing_dir)

        def process(df: DataFrame, batch_id: int) -> None:
            ingest_batch(spark, number_lines(positioned_lines(df)), batch_id, paths)
    elif landing_format == "lines":
        stream = (
            spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir)
        )

        def process(df: DataFrame, batch_id: int) -> None:
            ingest_batch(spark, df, batch_id, paths)
    else:
        raise ValueError(f"unknown landing format: {landing_format}")
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_feed_ingest(
    spark: SparkSession, landing_dir: str, output_dir: str, max_files_per_trigger: int = 16, landing_format: str = "lines"
) -> IngestPaths:
    """Ingest every file landed so far and stop; safe to call again later."""
    query = start_feed_ingest(spark, landing_dir, output_dir, max_files_per_trigger, True, landing_format)
    query.awaitTermination()
    return IngestPaths(output_dir.rstrip("/"))


def read_clean_records(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """All clean records ingested so far."""
    if not _readable(spark, paths.clean):
        return spark.createDataFrame([], clean_record_schema())
    return spark.read.schema(clean_record_schema()).parquet(paths.clean).select(*CLEAN_RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """All quarantined records ingested so far."""
    return spark.read.parquet(paths.quarantine).drop("batch_id")


def clean_record_schema() -> T.StructType:
    """Schema of clean feed records: feed keys, then the clean columns."""
    return T.StructType(
        [
            T.StructField("feed_file", T.StringType(), True),
            T.StructField("line_no", T.IntegerType(), True),
            T.StructField("delivered_at", T.TimestampNTZType(), True),
            *CLEAN_SCHEMA.fields,
        ]
    )
