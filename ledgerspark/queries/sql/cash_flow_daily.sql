SELECT * FROM daily_flows
