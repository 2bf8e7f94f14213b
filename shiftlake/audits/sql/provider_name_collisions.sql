SELECT ccn, provider_name,
       regexp_replace(lower(trim(provider_name, ' ')), ' +', ' ', 'g') AS name_key,
       count(*) OVER (PARTITION BY name_key) AS facilities,
       count(*) OVER (PARTITION BY provider_name) AS exact_facilities
FROM current_register WHERE trim(provider_name, ' ') <> '' QUALIFY facilities > 1
