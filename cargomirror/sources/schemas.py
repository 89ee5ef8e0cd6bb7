"""Declared schemas of the operational tables.

A table with a ``doc_kind`` column contains multiple document kinds; ``trx_no`` is unique only
within a kind. ``posted_at`` is the time at which a row became visible to readers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CURSOR = "trx_no"
KIND = "doc_kind"
POSTED_AT = "posted_at"

_TYPES = {
    "": StringType(),
    "long": LongType(),
    "int": IntegerType(),
    "time": TimestampNTZType(),
    "decimal": DecimalType(19, 4),
}


def _parse_schema(columns: str) -> StructType:
    """Parse whitespace-separated ``name:type`` entries into a schema. The type defaults to string."""
    entries = [entry.partition(":") for entry in columns.split()]
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, _, type_name in entries]
    )


SCHEMAS: dict[str, StructType] = {
    "freight_jobs": _parse_schema("""
        job_no job_type job_date:time shipment_type create_date_time:time status_code
    """),
    "job_totals": _parse_schema("""
        job_no total_sales_amt:decimal total_cost_amt:decimal total_p_sales_amt:decimal total_p_cost_amt:decimal
        total_cbm:decimal total_profit_amt:decimal total_profit_percent:decimal total_profit_per_cbm:decimal
    """),
    "job_cost_lines": _parse_schema("""
        job_no line_item_no:int item_code description customer_name cost_acc_code cost_amt:decimal
        cost_curr_code cost_vat_code
    """),
    "air_waybills": _parse_schema("""
        trx_no:long doc_kind posted_at:time job_no customer_name consignee_name shipment_type ship_mode awb_no
        mawb_no arrival_date_time:time delivery_agent_name shipper_name agent_code airport_dest_name dest_name
        booking_no delivery_type dimension:decimal dim_type pcs:decimal hawb_no available_pcs:decimal
        charge_weight:decimal commodity_description job_date:time origin_name
    """),
    "air_cost_sheets": _parse_schema("""
        awb_no awb_code awb_type confirm_on_bord flight_no cs_flight_date:time cs_charge_weight:decimal
        k_net_amt:decimal l_agent_sell_amt:decimal m_diff_for_vat:decimal n_adj_cost:decimal o_adj_sell:decimal
        voucher_no
    """),
    "sea_bills": _parse_schema("""
        trx_no:long doc_kind posted_at:time job_no customer_name consignee_name shipment_type ship_mode bl_no
        obl_no commodity_description origin_name port_of_loading_name dest_name port_of_discharge_name
        place_of_receipt place_of_delivery etd_date:time mother_vessel_name vessel_name voyage_no booking_no
        bl_issue_place bl_issue_date:time original_bl_no booking_container delivery_agent_name dest_cargo_type
        shipper_name yard_name hbl_no cargo_type commodity_code delivery_order_ready_remark eta_date:time
        master_gross_weight:decimal master_pcs:decimal master_volume:decimal mother_voyage notify_name
        shippingline_code
    """),
    "sea_bookings": _parse_schema("""
        booking_no booking_date_time:time booking_customer_name booking_seq_no delivery_type eta_date:time
    """),
    "cargo_lines": _parse_schema("""
        trx_no:long doc_kind posted_at:time line_item_no:int container_no container_type seal_no
        goods_description01 bl_no gross_weight:decimal pcs:decimal awb_no dimension:decimal height:decimal
        length:decimal width:decimal
    """),
    "customs_approvals": _parse_schema("""
        trx_no:long posted_at:time booking_no customs_privilege paperless_terminal approve_by
        approve_date_time:time
    """),
    "finance_docs": _parse_schema("""
        trx_no:long doc_kind posted_at:time ref_no job_no invoice_no apply_to_invoice acc_code bank_code
        invoice_and_vat_local_amt:decimal vat_code vat_amt:decimal invoice_date:time voucher_no voucher_type
        customer_name awb_or_bl_no billing_party_code origin_name port_of_loading_name dest_name
        port_of_discharge_name eta_date:time etd_date:time pcs:decimal total_exm_amt:decimal
        total_local_vat_amt:decimal total_std_amt:decimal total_zero_amt:decimal shipper_code vessel_name
        bank_acc_code bill_collector_code cheque_no pay_mode receipt_no receipt_type receipt_local_amt:decimal
        receipt_date:time invoice_or_cheque_no local_amt:decimal
    """),
    "vendor_vat_records": _parse_schema("""
        ref_no vendor_vat_receipt_no vendor_name paid_amt:decimal total_exm_amt:decimal total_std_amt:decimal
        total_vat_amt:decimal total_zero_amt:decimal curr_code pay_ref_no
    """),
    "finance_lines": _parse_schema("""
        trx_no:long doc_kind posted_at:time line_item_no:int description item_code local_amt:decimal qty:decimal
        vat_code amt:decimal curr_code vat_amt:decimal bill_type_flag acc_code paid_invoice_no
        paid_invoice_trx_no:long receipt_local_amt:decimal
    """),
}


def get_arrival_time_column(table: str) -> str | None:
    """Return the name of the table's arrival time column, or None if it has none."""
    return next(
        (
            name
            for name in (POSTED_AT, "create_date_time")
            if name in SCHEMAS[table].names
        ),
        None,
    )
