-- Two loads of customs approvals: only a run with new rows makes a commit.
WITH loaded AS (
    SELECT count(DISTINCT booking_no) AS bookings FROM customs_approvals
)
SELECT 1 AS run_no, bookings AS rows_written, (bookings > 0)::INT AS commits FROM loaded
UNION ALL
SELECT 2, 0, (bookings > 0)::INT FROM loaded
