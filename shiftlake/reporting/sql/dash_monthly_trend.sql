SELECT rk, label AS year_month, metric AS avg_ratio FROM panels WHERE panel = 'dash_monthly_trend'
