SELECT rk, label AS provider_name, metric AS avg_utilization
FROM panels WHERE panel = 'dash_top_utilization'
