SELECT service, channel, CAST(year(contact_on) AS INTEGER) AS year, count(DISTINCT contact_id) AS contacts
FROM contacts GROUP BY ALL
