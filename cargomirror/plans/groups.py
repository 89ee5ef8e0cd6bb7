"""The ten document groups and their 17 replica tables.

The column lists define the replica's fixed schemas. Appends are positional, so column order matters.
"""

from __future__ import annotations

from cargomirror.functions.cleansing import null_to_blank, null_to_placeholder, to_money
from cargomirror.plans.spec import LoadGroup, TableLayout, LineSpec, LookupSpec, names

JOBS = LoadGroup(
    name="job",
    table="freight_jobs",
    layout=TableLayout(
        "job_master",
        names(
            """job_no job_type job_date shipment_type total_sales_amt total_cost_amt total_p_sales_amt
            total_p_cost_amt total_cbm total_profit_amt total_profit_percent total_profit_per_cbm
            create_date_time id"""
        ),
        verbatim=("job_no", "create_date_time"),
        rules={
            "job_type": null_to_blank,
            "shipment_type": null_to_blank,
            "job_date": null_to_placeholder,
        },
    ),
    lookup=LookupSpec(
        "job_totals",
        key="job_no",
        columns=names(
            """total_sales_amt total_cost_amt total_p_sales_amt total_p_cost_amt total_cbm
            total_profit_amt total_profit_percent total_profit_per_cbm"""
        ),
    ),
    lines=LineSpec(
        "job_cost_lines",
        parent="job_no",
        layout=TableLayout(
            "job_costing",
            names(
                """job_no line_item_no item_code description customer_name cost_acc_code cost_amt
                cost_curr_code cost_vat_code"""
            ),
            verbatim=("job_no", "item_code"),
        ),
    ),
)

AIR_EXPORT = LoadGroup(
    name="air_export",
    table="air_waybills",
    version_keys=("job_no", "awb_no"),
    layout=TableLayout(
        "air_export_awb",
        names(
            """trx_no job_no awb_no awb_code awb_type mawb_no agent_code airport_dest_name dest_name
            arrival_date_time booking_no consignee_name customer_name delivery_agent_name delivery_type
            shipment_type ship_mode shipper_name dimension dim_type pcs confirm_on_bord flight_no
            cs_flight_date cs_charge_weight k_net_amt l_agent_sell_amt m_diff_for_vat n_adj_cost
            o_adj_sell voucher_no"""
        ),
        verbatim=("job_no", "awb_no"),
    ),
    lookup=LookupSpec(
        "air_cost_sheets",
        key="awb_no",
        columns=names(
            """awb_code awb_type confirm_on_bord flight_no cs_flight_date cs_charge_weight
            k_net_amt l_agent_sell_amt m_diff_for_vat n_adj_cost o_adj_sell voucher_no"""
        ),
    ),
    lines=LineSpec(
        "cargo_lines",
        parent="awb_no",
        layout=TableLayout(
            "air_export_dimension",
            names("awb_no line_item_no gross_weight dimension height length width pcs"),
            verbatim=("awb_no",),
        ),
    ),
)

AIR_IMPORT = LoadGroup(
    name="air_import",
    table="air_waybills",
    version_keys=("job_no",),
    layout=TableLayout(
        "air_import_awb",
        names(
            """trx_no job_no awb_no mawb_no hawb_no arrival_date_time available_pcs charge_weight
            commodity_description consignee_name customer_name delivery_agent_name job_date origin_name
            shipment_type ship_mode shipper_name"""
        ),
        verbatim=("job_no", "awb_no"),
    ),
)

# bl_no is cleansed here, so all bills with a missing bl_no are deduplicated as one document, and
# lines with a missing bl_no never match a header.
SEA_EXPORT = LoadGroup(
    name="sea_export",
    table="sea_bills",
    version_keys=("job_no", "bl_no"),
    layout=TableLayout(
        "sea_export_bl",
        names(
            """trx_no job_no booking_no bl_no bl_issue_place bl_issue_date obl_no original_bl_no
            booking_container booking_date_time booking_customer_name booking_seq_no
            commodity_description consignee_name customer_name delivery_agent_name delivery_type
            dest_cargo_type origin_name port_of_loading_name dest_name port_of_discharge_name
            place_of_delivery eta_date etd_date place_of_receipt mother_vessel_name vessel_name
            shipment_type ship_mode shipper_name voyage_no yard_name"""
        ),
        verbatim=("job_no",),
    ),
    lookup=LookupSpec(
        "sea_bookings",
        key="booking_no",
        columns=names(
            "booking_date_time booking_customer_name booking_seq_no delivery_type eta_date"
        ),
    ),
    lines=LineSpec(
        "cargo_lines",
        parent="bl_no",
        layout=TableLayout(
            "sea_export_cargo",
            names(
                "bl_no line_item_no container_no seal_no container_type gross_weight pcs"
            ),
        ),
    ),
)

SEA_IMPORT = LoadGroup(
    name="sea_import",
    table="sea_bills",
    version_keys=("job_no",),
    standard_batch=20,
    layout=TableLayout(
        "sea_import_bl",
        names(
            """trx_no job_no bl_no hbl_no obl_no cargo_type commodity_code commodity_description
            consignee_name customer_name delivery_order_ready_remark origin_name port_of_loading_name
            dest_name port_of_discharge_name place_of_delivery eta_date etd_date place_of_receipt
            master_gross_weight master_pcs master_volume mother_vessel_name mother_voyage notify_name
            shipment_type ship_mode shippingline_code vessel_name voyage_no"""
        ),
        verbatim=("job_no",),
    ),
    lines=LineSpec(
        "cargo_lines",
        parent="trx_no",
        layout=TableLayout(
            "sea_import_cargo",
            names(
                "trx_no line_item_no goods_description01 container_no container_type seal_no"
            ),
        ),
    ),
)

CUSTOMS = LoadGroup(
    name="customs",
    table="customs_approvals",
    version_keys=("booking_no",),
    required="booking_no",
    layout=TableLayout(
        "customs_privilege",
        names(
            "trx_no booking_no customs_privilege paperless_terminal approve_by approve_date_time"
        ),
        verbatim=("booking_no",),
    ),
)

VENDOR_INVOICE = LoadGroup(
    name="vendor_invoice",
    table="finance_docs",
    version_keys=("ref_no",),
    layout=TableLayout(
        "vendor_invoice",
        names(
            """trx_no ref_no job_no invoice_no apply_to_invoice acc_code bank_code vat_code vat_amt
            invoice_and_vat_local_amt invoice_date voucher_no voucher_type vendor_vat_receipt_no
            vendor_name paid_amt total_exm_amt total_std_amt total_vat_amt total_zero_amt curr_code
            pay_ref_no"""
        ),
        verbatim=("ref_no", "job_no"),
    ),
    lookup=LookupSpec(
        "vendor_vat_records",
        key="ref_no",
        columns=names(
            """vendor_vat_receipt_no vendor_name paid_amt total_exm_amt total_std_amt
            total_vat_amt total_zero_amt curr_code pay_ref_no"""
        ),
    ),
    lines=LineSpec(
        "finance_lines",
        parent="trx_no",
        layout=TableLayout(
            "vendor_invoice_detail",
            names(
                "trx_no line_item_no item_code description amt curr_code local_amt qty vat_amt vat_code"
            ),
        ),
    ),
)

CREDIT_INVOICE = LoadGroup(
    name="credit_invoice",
    table="finance_docs",
    version_keys=("ref_no",),
    layout=TableLayout(
        "credit_invoice",
        names(
            """trx_no ref_no job_no invoice_no apply_to_invoice acc_code bank_code awb_or_bl_no
            billing_party_code customer_name origin_name port_of_loading_name dest_name
            port_of_discharge_name eta_date etd_date pcs invoice_and_vat_local_amt total_exm_amt
            total_local_vat_amt total_std_amt total_zero_amt shipper_code vessel_name"""
        ),
        verbatim=("ref_no",),
    ),
    lines=LineSpec(
        "finance_lines",
        parent="trx_no",
        layout=TableLayout(
            "credit_invoice_detail",
            names(
                "trx_no line_item_no item_code description bill_type_flag local_amt qty vat_code"
            ),
        ),
    ),
)

CUSTOMER_RECEIPT = LoadGroup(
    name="customer_receipt",
    table="finance_docs",
    version_keys=("ref_no",),
    layout=TableLayout(
        "customer_receipt",
        names(
            """trx_no ref_no bank_acc_code bank_code bill_collector_code cheque_no customer_name
            pay_mode receipt_no receipt_type receipt_local_amt receipt_date"""
        ),
        verbatim=("ref_no",),
    ),
    lines=LineSpec(
        "finance_lines",
        parent="trx_no",
        layout=TableLayout(
            "customer_receipt_detail",
            names(
                """trx_no line_item_no description acc_code paid_invoice_no paid_invoice_trx_no
                receipt_local_amt"""
            ),
            # The replica stores this identifier as a decimal, with 0.00 for missing values.
            rules={"paid_invoice_trx_no": to_money},
        ),
    ),
)

SALES_LEDGER = LoadGroup(
    name="sales_ledger",
    table="finance_docs",
    layout=TableLayout(
        "sales_ledger",
        names(
            "trx_no ref_no customer_name invoice_or_cheque_no apply_to_invoice local_amt"
        ),
        verbatim=("ref_no",),
    ),
)

SHIPMENT_GROUPS = (AIR_EXPORT, AIR_IMPORT, SEA_EXPORT, SEA_IMPORT)
INVOICES_AND_RECEIPTS = (VENDOR_INVOICE, CREDIT_INVOICE, CUSTOMER_RECEIPT)
CURSOR_GROUPS = (*SHIPMENT_GROUPS, CUSTOMS, *INVOICES_AND_RECEIPTS, SALES_LEDGER)
ALL_GROUPS = (JOBS, *CURSOR_GROUPS)
GROUP_BY_NAME = {group.name: group for group in ALL_GROUPS}
