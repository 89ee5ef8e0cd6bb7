-- Each job with the lowest job that it can reach through shared numbers.
WITH RECURSIVE mentions (job_no, number_column, number) AS (
    SELECT rtrim(job_no, ' '), 'awb_no', rtrim(awb_no, ' ') FROM air_waybills
    UNION SELECT rtrim(job_no, ' '), 'mawb_no', rtrim(mawb_no, ' ') FROM air_waybills
    UNION SELECT rtrim(job_no, ' '), 'bl_no', rtrim(bl_no, ' ') FROM sea_bills
    UNION SELECT rtrim(job_no, ' '), 'obl_no', rtrim(obl_no, ' ') FROM sea_bills
),
stars AS (
    SELECT job_no, min(job_no) OVER (PARTITION BY number_column, number) AS centre
    FROM mentions WHERE regexp_matches(job_no, '[A-Za-z0-9]') AND regexp_matches(number, '[A-Za-z0-9]')
),
links (here, there) AS MATERIALIZED (
    SELECT job_no, centre FROM stars UNION SELECT centre, job_no FROM stars
),
reaches (job_no, origin) AS (
    SELECT job_no, job_no FROM mentions WHERE regexp_matches(job_no, '[A-Za-z0-9]')
    UNION
    SELECT there, origin FROM reaches JOIN links ON job_no = here WHERE origin < there
)
SELECT job_no, min(origin) AS group_job_no, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reaches
GROUP BY job_no
