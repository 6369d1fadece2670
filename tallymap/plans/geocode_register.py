"""Geocode the place register incrementally, resuming across runs.

The stored register has a ``status`` column that is null until a place has been processed. Each step
upserts its results by ``location_id`` and commits them, so an interruption loses at most one step's work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.functions.geo import needs_geocoding
from tallymap.operators import geocoding
from tallymap.storage.batch_table import BatchTable
from tallymap.storage.scratch import materialize

DEFAULT_STEPS = 8


def get_register_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, root, ["location_id"])


def run(
    places: DataFrame,
    gazetteer: DataFrame,
    municipalities: DataFrame,
    root: str,
    steps: int = DEFAULT_STEPS,
    stop_after: int | None = None,
) -> DataFrame:
    """Geocode the pending places in ``steps`` hash buckets, one per step, and return the stored register.

    The first run stores a copy of ``places`` under ``root``. ``stop_after`` ends this run after
    that many steps.
    """
    register = get_register_table(places.sparkSession, root)
    if not register.exists():
        register.write(
            places.withColumn("status", F.when(~needs_geocoding(), geocoding.KEPT))
        )

    stored = register.read()
    bucket = F.pmod(F.xxhash64("location_id"), F.lit(steps))
    pending_places = materialize(
        geocoding.with_lookup_text(
            stored.where(F.isnull("status")), municipalities
        ).withColumn("step", bucket)
    )
    pending_steps = sorted(pending_places.agg(F.collect_set("step")).first()[0])[
        :stop_after
    ]
    if pending_steps:
        address_lookup = materialize(geocoding.address_book(gazetteer))
        for step in pending_steps:
            geocoded = geocoding.look_up_coordinates(
                pending_places.where(F.col("step") == step), address_lookup
            )
            register.write(geocoded.select(*stored.columns))
    return register.read()
