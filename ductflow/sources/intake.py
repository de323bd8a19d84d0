"""Input file tracking per output folder, so that each file is processed exactly once."""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ductflow.sources.folder import Folder
from ductflow.sources.inputs import SCHEMAS, create_empty_df, read_input
from ductflow.sources.table import Batch

FEED = "_feed"


class InputFileTracker:
    """Tracks an input table's files for one output, as batches numbered in discovery order.

    Creating a tracker records any new files as the next batch. Files are identified by their full
    URI, regardless of how ``data_dir`` is written, and must not change after landing.

    Each output is bound to one ``feed``. Two different subsets of the same messages could overlap
    and produce duplicates, so a second feed is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        output: str,
        feed: str = "whole files",
    ):
        Folder(spark, output).claim(FEED, feed)
        self._spark, self._name = spark, name
        self._ledger = ledger = Folder(spark, f"{output}/_intake/{name}")
        batch_ids = range(len(ledger.children("files")))
        self._deliveries = [
            json.loads(ledger.read_text(f"files/{n}.json")) for n in batch_ids
        ]
        input_files = set(read_input(spark, data_dir, name).inputFiles())
        new_files = sorted(input_files.difference(*self._deliveries))
        if new_files or not self._deliveries:
            ledger.publish_text(f"files/{len(batch_ids)}.json", json.dumps(new_files))
            self._deliveries.append(new_files)

    @property
    def latest(self) -> Batch:
        """The identifier of the most recent batch."""
        return Batch(self._name, len(self._deliveries) - 1)

    def pending(self, job_name: str) -> Iterator[tuple[DataFrame, Batch]]:
        """Yield the job's unfinished batches in order. An interrupted batch is replayed."""
        for batch_id, files in enumerate(self._deliveries):
            success_marker = f"finished/{job_name}/{batch_id}"
            if not self._ledger.exists(success_marker):
                yield self._read(files), Batch(self._name, batch_id)
                self._ledger.publish_text(success_marker, "")

    def up_to(self, batch: Batch) -> DataFrame:
        """Read all batches up to and including ``batch``."""
        return self._read(list(chain(*self._deliveries[: batch.number + 1])))

    def _read(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return create_empty_df(self._spark, SCHEMAS[self._name])
        # Spark lists files as percent-encoded URIs but reads glob patterns, so decode and escape.
        paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files)
        return self._spark.read.schema(SCHEMAS[self._name]).parquet(*paths)
