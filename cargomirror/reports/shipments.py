"""Air and sea shipment reports: register, margins, volumes, transit times and customs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargomirror.frames import union_all
from cargomirror.functions.amounts import total
from cargomirror.functions.cleansing import blank_to_null
from cargomirror.functions.dates import known_month, month_of
from cargomirror.functions.keys import real_number_or_null
from cargomirror.operators.filters import filter_not_blank
from cargomirror.operators.graphs import connected_components
from cargomirror.operators.joins import attach_greatest, join_exact, join_on
from cargomirror.operators.versions import keep_last
from cargomirror.plans.documents import (
    read_current_headers,
    read_headers,
    join_top_lookup_match,
)
from cargomirror.plans.groups import (
    AIR_EXPORT,
    CUSTOMS,
    SEA_EXPORT,
    SEA_IMPORT,
    SHIPMENT_GROUPS,
)
from cargomirror.plans.shipments import get_import_bills_with_transit_days
from cargomirror.scratch import checkpoint_reliably
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR, KIND

# Maps each shipment table to its document number and master (consolidation) number columns.
_NUMBER_COLUMNS = {
    "air_waybills": ("awb_no", "mawb_no"),
    "sea_bills": ("bl_no", "obl_no"),
}


def shipment_register(spark: SparkSession, source: Source | str) -> DataFrame:
    """Union the current air waybills and bills of lading for both imports and exports."""
    source = open_source(spark, source)
    shipments = union_all(
        read_current_headers(source, group).selectExpr(
            f"'{group.kind}' AS {KIND}",
            CURSOR,
            "job_no",
            f"{_NUMBER_COLUMNS[group.table][0]} AS document_no",
            f"{_NUMBER_COLUMNS[group.table][1]} AS master_no",
            "customer_name",
            "consignee_name",
            "shipment_type",
            "ship_mode",
        )
        for group in SHIPMENT_GROUPS
    )
    return shipments.withColumns(
        {name: blank_to_null(name) for name in shipments.columns[2:]}
    )


def air_export_lane_margin(spark: SparkSession, source: Source | str) -> DataFrame:
    """Aggregate air export chargeable weight, cost, sales and margin by destination airport and flight month."""
    source = open_source(spark, source)
    return (
        join_top_lookup_match(
            read_current_headers(source, AIR_EXPORT), source, AIR_EXPORT
        )
        .groupBy(
            blank_to_null("airport_dest_name").alias("airport_dest_name"),
            month_of("cs_flight_date").alias("flight_month"),
        )
        .agg(
            F.count("*").alias("waybill_count"),
            total("cs_charge_weight").alias("charge_weight"),
            total("k_net_amt").alias("net_amt"),
            total("l_agent_sell_amt").alias("sell_amt"),
        )
        .withColumn("margin_amt", F.expr("sell_amt - net_amt"))
    )


def sea_container_volume(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count cargo lines, bills and distinct containers by direction, departure month and container type."""
    source = open_source(spark, source)
    imports = read_current_headers(source, SEA_IMPORT)
    exports_with_bl_no = filter_not_blank(
        keep_last(read_headers(source, SEA_EXPORT), ["job_no"], [CURSOR]), "bl_no"
    )
    exports = keep_last(exports_with_bl_no, [F.rtrim("bl_no")], [CURSOR])
    cargo_lines = union_all(
        join_on(
            source.read("cargo_lines", group.kind),
            bills.selectExpr(group.lines.parent, f"{CURSOR} AS bill", "etd_date"),
            group.lines.parent,
        ).selectExpr(
            f"'{group.kind}' AS {KIND}",
            "bill",
            "etd_date",
            "container_type",
            "container_no",
        )
        for group, bills in ((SEA_IMPORT, imports), (SEA_EXPORT, exports))
    )
    return cargo_lines.groupBy(
        KIND,
        known_month("etd_date").alias("etd_month"),
        blank_to_null("container_type").alias("container_type"),
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("bill").alias("bill_count"),
        F.count_distinct(blank_to_null("container_no")).alias("container_count"),
    )


def sea_transit_times(spark: SparkSession, source: Source | str) -> DataFrame:
    """Summarize planned sea import transit days per lane: min, max, mean, and exact median and 90th percentile.

    Percentiles are computed from a histogram of transit days, so high-volume lanes do not cause skew.
    """
    lane_columns = ["port_of_loading_name", "port_of_discharge_name"]
    lane_window = Window.partitionBy(*lane_columns)
    histogram = (
        get_import_bills_with_transit_days(open_source(spark, source))
        .filter("transit_days IS NOT NULL")
        .groupBy(
            *[blank_to_null(name).alias(name) for name in lane_columns], "transit_days"
        )
        .agg(F.count("*").alias("bills"))
        .withColumns(
            {
                "lane_bills": F.sum("bills").over(lane_window),
                "bills_so_far": F.sum("bills").over(
                    lane_window.orderBy("transit_days")
                ),
            }
        )
    )
    return histogram.groupBy(*lane_columns).agg(
        F.sum("bills").alias("bill_count"),
        F.min("transit_days").alias("min_days"),
        F.expr(
            "min(transit_days) FILTER (WHERE 2 * bills_so_far >= lane_bills) AS median_days"
        ),
        F.expr(
            "min(transit_days) FILTER (WHERE 10 * bills_so_far >= 9 * lane_bills) AS p90_days"
        ),
        F.max("transit_days").alias("max_days"),
        F.expr("sum(transit_days * bills) / sum(bills) AS mean_days"),
    )


def export_customs_coverage(spark: SparkSession, source: Source | str) -> DataFrame:
    """Left join each current air and sea export to the latest customs approval for its booking."""
    source = open_source(spark, source)
    exports = union_all(
        read_current_headers(source, group).selectExpr(
            f"'{group.kind}' AS {KIND}", CURSOR, "job_no", "booking_no"
        )
        for group in (AIR_EXPORT, SEA_EXPORT)
    )
    approvals = CUSTOMS.header.cleanse(
        filter_not_blank(read_headers(source, CUSTOMS), "booking_no")
    ).selectExpr(
        "booking_no",
        f"{CURSOR} AS approval_trx_no",
        "customs_privilege",
        "approve_date_time",
    )
    return attach_greatest(exports, approvals, "booking_no", ["approval_trx_no"])


def consolidation_groups(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find connected components of jobs sharing waybill or bill numbers, labeled by their lowest job number.

    Jobs that share a document number are linked to the lowest job among them rather than pairwise,
    so a hot key adds one edge per job instead of a quadratic number of edges.
    """
    source = open_source(spark, source)
    document_refs = union_all(
        source.read(table)
        .withColumns({name: real_number_or_null(name) for name in ("job_no", *columns)})
        .unpivot("job_no", list(columns), "number_column", "number")
        for table, columns in _NUMBER_COLUMNS.items()
    )
    document_refs = checkpoint_reliably(document_refs.filter("job_no IS NOT NULL"))
    non_null_refs = document_refs.filter("number IS NOT NULL")
    shared_numbers = (
        non_null_refs.groupBy("number_column", "number")
        .agg(F.min("job_no").alias("lowest"), F.max("job_no").alias("highest"))
        .filter("lowest < highest")
    )
    edges = join_exact(non_null_refs, shared_numbers, ["number_column", "number"])
    components = connected_components(edges.selectExpr("job_no AS a", "lowest AS b"))
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    connected_jobs = join_exact(
        components, component_stats, ["component"]
    ).withColumnRenamed("node", "job_no")
    return (
        document_refs.select("job_no")
        .distinct()
        .join(connected_jobs, "job_no", "left")
        .selectExpr(
            "job_no",
            "coalesce(lowest, job_no) AS group_job_no",
            "coalesce(size, 1) AS group_size",
        )
    )
