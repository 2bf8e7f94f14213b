SELECT ccn,
       (row_number() OVER (facility ORDER BY sha256(ccn || '|' || work_date)))::INTEGER AS draw_no,
       work_date, count(*) OVER facility AS reported_days,
       reported_days / least(reported_days, 5) AS sample_weight
FROM (SELECT DISTINCT ccn, work_date FROM dated)
WINDOW facility AS (PARTITION BY ccn) QUALIFY draw_no <= 5
