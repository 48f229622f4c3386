"""Loading landed claim files continuously.

Each micro-batch of landed lines goes through the same exactly-once loader as
the batch load (`claimsieve.plans.ingest.LandingLoader`): the first delivery
of each file name not loaded before is parsed, its lines written to the run's
own folder, and the files committed to the ledger. A replayed micro-batch
finds its files already committed and loads nothing; a micro-batch that
stopped before its commit is loaded again in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimsieve.plans.ingest import LandingLoader


def run_landing_stream(source: DataFrame, loader: LandingLoader, checkpoint: str) -> None:
    """Consume all landed lines available now, then stop (restartable)."""

    def load(micro: DataFrame, epoch_id: int) -> None:
        loader.load(micro)

    query = (
        source.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
