"""Reports over the fact table: demand, response times and clinical findings."""
