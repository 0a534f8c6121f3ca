-- Transitions between the services of a person's consecutive admissions, with the lower median of days.
WITH d AS (
    SELECT DISTINCT person_id, service, admitted_on
    FROM episodes WHERE service IN ('SSR', 'SIC', 'CCP')
),
t AS (
    SELECT person_id, lag(service) OVER w AS from_service, service AS to_service,
           date_diff('day', lag(admitted_on) OVER w, admitted_on) AS days
    FROM d
    WINDOW w AS (PARTITION BY person_id ORDER BY admitted_on, service)
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY from_service, to_service ORDER BY days) AS rn,
           count(*) OVER (PARTITION BY from_service, to_service) AS n
    FROM t WHERE from_service IS NOT NULL
)
SELECT from_service, to_service, count(*) AS transitions, count(DISTINCT person_id) AS people,
       min(days) FILTER (WHERE rn = (n + 1) // 2) AS median_days
FROM r GROUP BY ALL
