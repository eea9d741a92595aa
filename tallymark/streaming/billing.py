"""The streaming billing pipeline, from CSV ingestion through bronze and silver to the monitors."""

from pyspark.sql.streaming import StreamingQuery

from tallymark.plans.quality.systems import BILLING
from tallymark.sources.lake import Lake
from tallymark.sources.scratch import materialize
from tallymark.streaming import layers, watches


def run_billing_streams(
    lake: Lake, landing_dir: str, every: str | None = None, multiline: bool = True
) -> None:
    """Process the files in ``landing_dir``; with a trigger interval, run until a query fails.

    The monitors compare against snapshots of the batch job's silver CRM and analytics tables,
    taken at startup, so the batch job can safely overwrite those tables while the streams run.
    """
    crm_df = materialize(lake.read("silver/crm").select("customer_id"))
    analytics_df = materialize(lake.read("silver/analytics"))

    def await_queries(*queries: StreamingQuery) -> None:
        wait = (
            StreamingQuery.processAllAvailable
            if every
            else StreamingQuery.awaitTermination
        )
        for query in queries:
            wait(query)

    await_queries(layers.ingest_files(lake, BILLING, landing_dir, every, multiline))
    bronze_df = layers.read_bronze_stream(lake, BILLING)
    await_queries(
        layers.stream_to_silver(lake, BILLING, bronze_df, every),
        layers.drop_redeliveries(lake, bronze_df, every),
    )
    silver_df = lake.stream(
        layers.silver_table(BILLING), BILLING.clean(bronze_df).schema
    )
    await_queries(
        watches.ReconciliationMonitor(lake).start(silver_df, analytics_df, every),
        watches.VolumeMonitor(lake).start(silver_df, every),
        watches.OrphanMonitor(lake).start(silver_df, crm_df, every),
    )
    if every:
        lake.spark.streams.awaitAnyTermination()
