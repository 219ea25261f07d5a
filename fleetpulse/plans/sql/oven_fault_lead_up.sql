-- The last cook start before each oven fault, and the pauses between the two.
WITH f AS (SELECT DISTINCT device_id, cook_chamber, CASE WHEN regexp_full_match(eventtime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches(eventtime, '(Z|[+-]\d{2}:\d{2})$') THEN eventtime ELSE eventtime || 'Z' END AS TIMESTAMPTZ) END AS t FROM ({{oven_state_events}}) WHERE state = 'fault'),
c AS (SELECT device_id, cook_chamber, recipe_group, CASE WHEN regexp_full_match(eventtime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches(eventtime, '(Z|[+-]\d{2}:\d{2})$') THEN eventtime ELSE eventtime || 'Z' END AS TIMESTAMPTZ) END AS t FROM ({{cook_start_events}})),
p AS (SELECT DISTINCT device_id, cook_chamber, CASE WHEN regexp_full_match(eventtime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches(eventtime, '(Z|[+-]\d{2}:\d{2})$') THEN eventtime ELSE eventtime || 'Z' END AS TIMESTAMPTZ) END AS t FROM ({{cook_pause_resume_events}}) WHERE op_id = 'cook_pause'),
l AS (SELECT f.device_id, f.cook_chamber, f.t AS fault_time, max(c.t) AS cook_time
      FROM f LEFT JOIN c ON c.device_id = f.device_id AND c.cook_chamber = f.cook_chamber AND c.t < f.t AND year(timezone('UTC', c.t)) <> 1970
      WHERE f.t IS NOT NULL AND year(timezone('UTC', f.t)) <> 1970 AND f.cook_chamber IS NOT NULL GROUP BY 1, 2, 3)
SELECT device_id, cook_chamber, fault_time, cook_time,
       (SELECT min(recipe_group) FROM c WHERE c.device_id = l.device_id AND c.cook_chamber = l.cook_chamber AND c.t = cook_time) AS recipe_group,
       epoch_us(fault_time) // 1000000 - epoch_us(cook_time) // 1000000 AS seconds_since_cook,
       CASE WHEN cook_time IS NOT NULL THEN (SELECT count(*) FROM p WHERE p.device_id = l.device_id AND p.cook_chamber = l.cook_chamber
        AND p.t > cook_time AND p.t < fault_time) END AS pauses
FROM l
