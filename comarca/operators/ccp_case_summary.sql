WITH v AS (
  SELECT case_id, count(DISTINCT contact_id) AS visits, count(DISTINCT professional_id) AS team,
         min(contact_on) AS first_contact, max(contact_on) AS last_contact
  FROM contacts
  WHERE service = 'CCP' AND case_id IS NOT NULL
    AND contact_on >= DATE '2023-01-01' AND contact_on < DATE '2024-01-01'
  GROUP BY case_id),
p AS (SELECT case_id, count(DISTINCT person_id) AS people FROM episodes WHERE service = 'CCP' GROUP BY case_id)
SELECT v.case_id, coalesce(p.people, 0) AS people, v.visits, v.team, v.first_contact, v.last_contact
FROM v LEFT JOIN p USING (case_id)
