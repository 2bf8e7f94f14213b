-- The terms that the queries' defining statements share, in DuckDB's dialect. They are written
-- for reading, not for speed, and take none of the shortcuts that the Spark code does.
WITH
dated_staffing AS NOT MATERIALIZED (
    SELECT lpad(provnum, 6, '0') AS ccn, *,
           CASE WHEN regexp_full_match(workdate, '\d\d/\d\d/\d{4}') AND workdate NOT LIKE '%0000'
                THEN try_strptime(workdate, '%m/%d/%Y')::DATE END AS work_date,
           coalesce(hrs_rn, 0) + coalesce(hrs_lpn, 0) + coalesce(hrs_cna, 0) AS total_nurse_hours,
           coalesce(mdscensus, 0) AS mds_census
    FROM raw_pbj),
staffing AS (
    SELECT *,
           CASE WHEN mds_census > 0 THEN total_nurse_hours / mds_census END
               AS nurse_to_patient_ratio,
           strftime(work_date, '%Y-%m') AS year_month
    FROM dated_staffing),
dated AS (SELECT * FROM staffing WHERE ccn IS NOT NULL AND work_date IS NOT NULL),
occupied AS (SELECT * FROM dated WHERE mdscensus > 0),
days AS (
    SELECT ccn, work_date, sum(total_nurse_hours) AS hours, sum(mdscensus)::BIGINT AS census,
           sum(total_nurse_hours) / sum(mdscensus) AS hours_per_resident
    FROM occupied GROUP BY ALL),
deliveries AS (
    SELECT ccn, work_date, year_month, load_date, count(*) AS row_count,
           sum(total_nurse_hours) AS hours, sum(mds_census)::BIGINT AS census
    FROM dated GROUP BY ALL),

register AS (
    SELECT cms_certification_number_ccn AS ccn, provider_name, provider_address, provider_city,
           provider_state AS facility_state, ownership_type,
           number_of_certified_beds AS certified_beds, remarks, load_date,
           CASE WHEN regexp_full_match(number_of_certified_beds, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN number_of_certified_beds::DOUBLE END AS beds
    FROM raw_provider),
snapshots AS (
    SELECT * FROM register WHERE ccn IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ccn, load_date
        ORDER BY provider_name NULLS LAST, facility_state NULLS LAST, certified_beds NULLS LAST) = 1),
current_register AS (
    SELECT *, min(load_date) OVER (PARTITION BY ccn) AS first_load_date FROM snapshots
    QUALIFY load_date = max(load_date) OVER (PARTITION BY ccn)),
current_scores AS (
    SELECT cms_certification_number_ccn AS ccn, measure_code, adjusted_score, observed_score,
           expected_score, load_date, min(load_date) OVER pair AS first_load_date
    FROM raw_quality WHERE cms_certification_number_ccn IS NOT NULL AND measure_code IS NOT NULL
    WINDOW pair AS (PARTITION BY cms_certification_number_ccn, measure_code)
    QUALIFY row_number() OVER (pair ORDER BY load_date DESC, adjusted_score DESC NULLS LAST,
        observed_score DESC NULLS LAST, expected_score DESC NULLS LAST) = 1),

fact AS (
    SELECT s.*, r.* EXCLUDE (ccn, load_date, beds),
           CASE WHEN r.beds > 0 THEN s.mds_census / r.beds END AS bed_utilization_rate
    FROM staffing s LEFT JOIN register r ON r.ccn = s.ccn),
dimension AS (
    SELECT s.ccn, r.provider_name, r.facility_state, r.certified_beds
    FROM (SELECT DISTINCT ccn FROM staffing) s LEFT JOIN current_register r ON r.ccn = s.ccn),
enriched AS (
    SELECT f.ccn, work_date, year_month, d.provider_name, d.facility_state, d.certified_beds,
           mds_census, hrs_rn, hrs_lpn, hrs_cna, total_nurse_hours, nurse_to_patient_ratio,
           bed_utilization_rate
    FROM fact f LEFT JOIN dimension d ON d.ccn = f.ccn),
refresh_summary AS (
    SELECT 'fact_staffing_daily' AS table_name, year_month, count(*) AS row_count,
           count(DISTINCT ccn) AS facilities, sum(total_nurse_hours) AS total_nurse_hours,
           avg(nurse_to_patient_ratio) AS avg_ratio, avg(bed_utilization_rate) AS avg_utilization
    FROM fact GROUP BY year_month
    UNION ALL SELECT 'dim_facility', NULL, count(*), count(ccn), NULL, NULL, NULL FROM dimension
    UNION ALL SELECT 'quality_measures', NULL, count(*),
                     count(DISTINCT cms_certification_number_ccn), NULL, NULL, NULL
    FROM raw_quality),
panel_metrics AS (
    SELECT 'dash_monthly_trend' AS panel, year_month AS label, avg(nurse_to_patient_ratio) AS metric
    FROM enriched GROUP BY ALL
    UNION ALL SELECT 'dash_state_staffing', facility_state, avg(nurse_to_patient_ratio)
    FROM enriched WHERE ccn IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'dash_top_utilization', provider_name, avg(bed_utilization_rate)
    FROM enriched GROUP BY ALL
    UNION ALL SELECT 'dash_total_hours', provider_name, sum(total_nurse_hours)
    FROM enriched GROUP BY ALL),
panels AS (
    SELECT panel,
           row_number() OVER (PARTITION BY panel ORDER BY
               CASE WHEN panel <> 'dash_monthly_trend' THEN round(metric, 12) END DESC NULLS LAST,
               label NULLS LAST)::INTEGER AS rk,
           label, metric
    FROM panel_metrics
    QUALIFY rk <= 10 OR panel IN ('dash_monthly_trend', 'dash_state_staffing')),

listed_files AS (
    SELECT e.*, l.file_id, l.modified_time
    FROM expected_files e LEFT JOIN source_listing l
        ON l.file_name = e.file_name AND NOT l.trashed AND list_contains(l.parents, e.folder_id)
    QUALIFY row_number() OVER (PARTITION BY e.file_name ORDER BY l.list_pos DESC) = 1),
manifest AS (
    SELECT f.*, c.modified_time AS previous_time,
           CASE WHEN f.file_id IS NULL THEN 'missing'
                WHEN f.modified_time = c.modified_time THEN 'skipped'
                ELSE 'uploaded' END AS status
    FROM listed_files f LEFT JOIN ingest_control c USING (file_name)),
ingested AS (
    SELECT m.* EXCLUDE (status), s.csv_text,
           CASE WHEN bool_or(m.status = 'uploaded' AND s.file_id IS NULL)
                     OVER (PARTITION BY folder_id) THEN 'failed' ELSE m.status END AS status,
           raw_prefix || 'load_date=2024-11-05/' || file_name AS landed_key
    FROM manifest m LEFT JOIN source_files s ON s.file_id = m.file_id),

-- Record 1 is the header. Stray quotes are outside what these statements define.
csv_lines AS (
    SELECT file_name, raw_prefix, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no
    FROM (SELECT file_name, raw_prefix,
                 regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
                                    '(?:"[^"]*"|[^"\r\n])+') AS lines
          FROM listed_files JOIN source_files USING (file_id))),
csv_records AS (
    SELECT * EXCLUDE (line),
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
    FROM csv_lines),
csv_headers AS (
    SELECT file_name, raw_prefix, [lower(trim(f, ' ')) FOR f IN fields] AS header,
           list_contains(header, CASE raw_prefix WHEN 'raw/pbj/' THEN 'provnum'
                                 ELSE 'cms certification number (ccn)' END) AS accepted
    FROM csv_records WHERE record_no = 1),
good_records AS (
    SELECT h.file_name, h.raw_prefix, header, [nullif(f, '') FOR f IN fields] AS fields,
           [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN try_cast(f AS DOUBLE) END
            FOR f IN r.fields] AS decimals,
           [CASE WHEN regexp_full_match(f, ' *[+-]?\d+ *') THEN try_cast(f AS BIGINT) END
            FOR f IN r.fields] AS wholes
    FROM csv_records r JOIN csv_headers h USING (file_name)
    WHERE accepted AND record_no > 1 AND len(r.fields) = len(header)),
delivered_staffing AS (
    SELECT file_name, '2024-11-05' AS load_date,
           fields[list_position(header, 'provnum')] AS provnum,
           fields[list_position(header, 'workdate')] AS workdate,
           wholes[list_position(header, 'mdscensus')] AS mdscensus,
           decimals[list_position(header, 'hrs_rn')] AS hrs_rn,
           decimals[list_position(header, 'hrs_lpn')] AS hrs_lpn,
           decimals[list_position(header, 'hrs_cna')] AS hrs_cna
    FROM good_records WHERE raw_prefix = 'raw/pbj/'),
delivered_register AS (
    SELECT file_name, '2024-11-05' AS load_date,
           fields[list_position(header, 'cms certification number (ccn)')] AS ccn,
           fields[list_position(header, 'provider name')] AS provider_name,
           fields[list_position(header, 'provider address')] AS provider_address,
           fields[list_position(header, 'provider state')] AS facility_state,
           fields[list_position(header, 'number of certified beds')] AS certified_beds
    FROM good_records WHERE raw_prefix = 'raw/provider/'),
delivered_records AS (
    SELECT file_name, lpad(provnum, 6, '0') AS ccn,
           CASE WHEN regexp_full_match(workdate, '\d\d/\d\d/\d{4}') AND workdate NOT LIKE '%0000'
                THEN strftime(try_strptime(workdate, '%m/%d/%Y'), '%Y-%m') END AS year_month,
           coalesce(hrs_rn, 0) + coalesce(hrs_lpn, 0) + coalesce(hrs_cna, 0) AS hours,
           coalesce(mdscensus, 0) AS census
    FROM delivered_staffing),
delivered_beds AS (
    SELECT file_name, ccn,
           CASE WHEN regexp_full_match(certified_beds, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN certified_beds::DOUBLE END AS beds
    FROM delivered_register)
