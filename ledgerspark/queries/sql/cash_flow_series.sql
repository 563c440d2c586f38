SELECT * FROM flow_series
