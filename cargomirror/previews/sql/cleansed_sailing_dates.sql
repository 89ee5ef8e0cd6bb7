SELECT doc_kind, trx_no, etd_date, nullif(etd_date, TIMESTAMP '1900-01-01') AS cleansed FROM sea_bills
