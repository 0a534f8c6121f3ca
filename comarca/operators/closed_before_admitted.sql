SELECT DISTINCT episode_id, service, admitted_on, closed_on,
       CAST(admitted_on - closed_on AS BIGINT) AS days
FROM episodes WHERE closed_on < admitted_on
