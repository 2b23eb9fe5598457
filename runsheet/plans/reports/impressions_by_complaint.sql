SELECT chief_complaint_dispatch, provider_impression_primary, count(*) AS incidents,
    count(*) / sum(count(*)) OVER (PARTITION BY chief_complaint_dispatch) AS complaint_share,
    complaint_share * sum(count(*)) OVER ()
        / sum(count(*)) OVER (PARTITION BY provider_impression_primary) AS lift
FROM incident_facts
WHERE chief_complaint_dispatch IS NOT NULL AND provider_impression_primary IS NOT NULL
GROUP BY chief_complaint_dispatch, provider_impression_primary
QUALIFY incidents >= 5
