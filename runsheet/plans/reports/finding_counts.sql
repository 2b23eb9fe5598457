-- The exact number of facts behind every symptom and impression pair.
SELECT primary_symptom, provider_impression_primary, count(*) AS incidents
FROM incident_facts
WHERE primary_symptom IS NOT NULL AND provider_impression_primary IS NOT NULL
GROUP BY ALL
