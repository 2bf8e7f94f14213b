SELECT file_name,
       fields[list_position(header, 'cms certification number (ccn)')]
           AS cms_certification_number_ccn,
       fields[list_position(header, 'measure code')] AS measure_code,
       fields[list_position(header, 'measure description')] AS measure_description,
       fields[list_position(header, 'resident type')] AS resident_type,
       decimals[list_position(header, 'adjusted score')] AS adjusted_score,
       decimals[list_position(header, 'observed score')] AS observed_score,
       decimals[list_position(header, 'expected score')] AS expected_score,
       fields[list_position(header, 'footnote')] AS footnote,
       fields[list_position(header, 'measure period')] AS measure_period,
       '2024-11-05' AS load_date
FROM good_records WHERE raw_prefix = 'raw/quality/'
