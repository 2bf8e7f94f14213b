SELECT rk, label AS provider_name, metric AS total_nurse_hours
FROM panels WHERE panel = 'dash_total_hours'
