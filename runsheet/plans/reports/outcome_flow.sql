SELECT destination_type, disposition_ed, disposition_hospital, count(*) AS incidents,
    count(*) / sum(count(*)) OVER (PARTITION BY destination_type) AS destination_share,
    count(*) / sum(count(*)) OVER (PARTITION BY destination_type, disposition_ed) AS ed_share,
    avg(provider_to_destination_mins) AS mean_destination_mins
FROM incident_facts
GROUP BY destination_type, disposition_ed, disposition_hospital
