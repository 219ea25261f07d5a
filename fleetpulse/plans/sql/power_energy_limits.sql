-- Three-sigma limits of each oven's daily energy use.
SELECT device_id, count(*) AS cnt, avg(daily_total_energy_used) AS avg_energy,
       stddev_samp(daily_total_energy_used) AS stdev_energy,
       avg(daily_total_energy_used) + 3 * stddev_samp(daily_total_energy_used) AS UCL,
       avg(daily_total_energy_used) - 3 * stddev_samp(daily_total_energy_used) AS LCL
FROM ({{power_reports}}) GROUP BY 1
