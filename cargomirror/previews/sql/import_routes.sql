SELECT
    trx_no,
    place_of_receipt AS received_at,
    port_of_loading_name AS loaded_at,
    etd_date AS sails,
    port_of_discharge_name AS discharged_at,
    eta_date AS arrives,
    place_of_delivery AS delivered_at
FROM sea_bills
WHERE doc_kind = 'sea_import'
