"""Revision-aware streaming over a prediction log, whose files are rewritten whenever outcomes are merged in."""

from pyspark.sql import DataFrame

from dealsieve.session import cached
from dealsieve.sources.output import Output
from dealsieve.sources.revisions import INCOMPLETE_REVISION, revision
from dealsieve.sources.stored import KeyedTable
from dealsieve.sources.tables import read_stream, get_table_path
from dealsieve.streaming.runner import BatchHandler, Pace, run_foreach_batch


class LogRewrittenError(RuntimeError):
    """Raised when a rewrite of the log would cause a stream to double-count rows."""


class LogFollower:
    """Streams one revision of a log. Checkpoints are per revision, so a rewritten log is reprocessed in full."""

    def __init__(self, output: Output, data_dir: str, pace: Pace):
        self.output = output
        self.pace = pace
        self.path = get_table_path(data_dir, "prediction_log")
        self.rows = read_stream(
            output.spark, data_dir, "prediction_log", pace.files_per_batch
        )
        self.revision = revision(output.spark, self.path)
        if self.revision == INCOMPLETE_REVISION:
            raise LogRewrittenError(
                f"A merge into {self.path} is unfinished. Let it end, or run it again."
            )

    def own(self, name: str) -> str:
        """Return `name` scoped to this revision."""
        return f"{name}-{self.revision}" if self.revision else name

    def run(
        self,
        stream_df: DataFrame,
        batch_handler: BatchHandler,
        name: str,
        mode: str = "append",
    ) -> None:
        """Run the stream with `run_foreach_batch`, failing before any batch that may contain rewritten files."""

        def handle_unless_rewritten(batch_df: DataFrame, batch_id: int) -> None:
            if revision(self.output.spark, self.path) != self.revision:
                raise LogRewrittenError(
                    f"{self.path} was rewritten. Start the stream again to count it afresh."
                )
            batch_handler(batch_df, batch_id)

        run_foreach_batch(
            stream_df,
            handle_unless_rewritten,
            self.output,
            self.own(name),
            self.pace,
            mode,
        )

    def keep_current(
        self, aggregated_df: DataFrame, table: KeyedTable, name: str
    ) -> DataFrame:
        """Run a streaming aggregation, upsert each batch's updated groups into `table`, and return its contents."""

        def upsert_batch(updates_df: DataFrame, _: int) -> None:
            with cached(updates_df):
                table.upsert(updates_df)

        self.run(aggregated_df, upsert_batch, name, "update")
        return table.read()
