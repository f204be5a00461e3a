"""Landing jobs that process the deliveries (``extract_files`` and ``extract_lines``) in a folder.

Jobs write to the landing zone at ``zone``, or to a scratch folder if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.landing import lines
from fundkeel.landing.history import RecordHistory
from fundkeel.landing.zone import LandingZone
from fundkeel.sources.files import new_scratch_folder
from fundkeel.sources.raw import RawTables


def land_cashflow_extracts(
    spark: SparkSession, location: str, zone: str | None = None
) -> DataFrame:
    """Load the delivered cash flow files as typed rows and quarantine their invalid lines."""
    raw_tables = RawTables(spark, location)
    landing_zone = LandingZone(
        spark, zone or new_scratch_folder(spark, "landing"), ["cashflows"]
    )
    landing_zone.land(raw_tables["extract_files"], raw_tables["extract_lines"])
    return landing_zone.rows("cashflows")


def extract_rejects(
    spark: SparkSession, location: str, zone: str | None = None
) -> DataFrame:
    """Quarantine lines that fail schema validation across all deliveries, including superseded ones."""
    raw_tables = RawTables(spark, location)
    quarantine = LandingZone(
        spark, zone or new_scratch_folder(spark, "landing")
    ).quarantine
    validated_df = lines.validate_lines(
        raw_tables["extract_files"], raw_tables["extract_lines"]
    )
    quarantine.insert_missing(lines.get_rejected_lines(validated_df))
    return quarantine.read()


def extract_load_audit(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each delivered file's valid row count against the sender's expected row count."""
    raw_tables = RawTables(spark, location)
    extract_files = raw_tables["extract_files"]
    return lines.load_audit(
        extract_files,
        lines.build_audit_input(extract_files, raw_tables["extract_lines"]),
    )


def extract_record_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Add new deliveries to the record history and return each version with its validity range."""
    raw_tables = RawTables(spark, location)
    history = RecordHistory(spark, output or new_scratch_folder(spark, "history"))
    history.add(raw_tables["extract_files"], raw_tables["extract_lines"])
    return history.versions()
