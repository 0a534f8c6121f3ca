SELECT episode_id, person_id, case_id, service, commune_id, admitted_on, closed_on, loaded_at
FROM (SELECT DISTINCT episode_id, person_id, case_id, service, commune_id, admitted_on, closed_on, loaded_at
      FROM episodes WHERE loaded_at <= TIMESTAMPTZ '2023-01-01 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY loaded_at DESC) = 1
