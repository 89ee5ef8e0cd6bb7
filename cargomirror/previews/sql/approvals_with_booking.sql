SELECT trx_no, booking_no, customs_privilege FROM customs_approvals WHERE booking_no IS NOT NULL
