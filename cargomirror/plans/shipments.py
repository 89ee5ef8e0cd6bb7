"""Shipment queries shared by reports and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomirror.functions.dates import known_day
from cargomirror.plans.documents import read_current_headers
from cargomirror.plans.groups import SEA_IMPORT
from cargomirror.sources import Source


def get_import_bills_with_transit_days(source: Source) -> DataFrame:
    """Return current sea import bills with ``transit_days``, which is null if a date is missing or ETA precedes ETD."""
    transit_days = F.datediff(known_day("eta_date"), known_day("etd_date"))
    return read_current_headers(source, SEA_IMPORT).withColumn(
        "transit_days", F.when(transit_days >= 0, transit_days)
    )
