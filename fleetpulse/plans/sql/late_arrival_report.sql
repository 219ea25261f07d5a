-- Rows filed under a storage date other than their text event date.
WITH r AS (SELECT replace(substring(blob_hour, 1, 10), '/', '-') AS folder_date,
                  substring("timestamp", 1, 10) AS eventdate, em_id FROM heartbeats)
SELECT folder_date, eventdate, count(*) AS "rows", count(DISTINCT em_id) AS gateways FROM r
WHERE regexp_full_match(eventdate, '\d{4}-\d{2}-\d{2}') AND try_strptime(eventdate, '%Y-%m-%d') IS NOT NULL
  AND eventdate <> folder_date
GROUP BY 1, 2
