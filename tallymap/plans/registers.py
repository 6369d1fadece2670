"""Publish new versions of the candidate registry and the place register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.operators.lines import all_not_null
from tallymap.operators.registers import extend_place_register, merge_registry
from tallymap.schemas import REGISTRY_FIELDS, REGISTRY_KEY
from tallymap.sources.csv_files import REGISTRY_LAYOUT, scan_deliveries
from tallymap.storage.versions import publish


def publish_registry(
    existing: DataFrame, deliveries: DataFrame, root: str
) -> DataFrame:
    """Merge delivered registry files into ``existing``, publish the ``registry`` and return it.

    Also publishes ``quarantine`` (unreadable files and lines) and ``keyless`` (rows from either input
    with an incomplete key). Keyless rows from ``existing`` have a null ``file_id``.
    """
    scan = scan_deliveries(deliveries, REGISTRY_LAYOUT).stored()
    incomplete_key_rows = (
        scan.accepted()
        .unionByName(
            existing.select(*REGISTRY_KEY, *REGISTRY_FIELDS), allowMissingColumns=True
        )
        .where(~all_not_null(*REGISTRY_KEY))
        .withColumn("reason", F.lit("incomplete_key"))
    )
    merged = merge_registry(existing, scan.accepted("sent_at"))
    return publish(
        root, registry=merged, quarantine=scan.rejected(), keyless=incomplete_key_rows
    )["registry"]


def publish_place_register(places: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Add new places found in ``lines`` to ``places``, publish the ``register`` and return it."""
    return publish(root, register=extend_place_register(places.drop("status"), lines))[
        "register"
    ]
