SELECT DISTINCT host_name, host_since, host_neighbourhood FROM stage
