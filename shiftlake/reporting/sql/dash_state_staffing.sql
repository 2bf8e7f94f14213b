SELECT rk, label AS facility_state, metric AS avg_ratio
FROM panels WHERE panel = 'dash_state_staffing'
