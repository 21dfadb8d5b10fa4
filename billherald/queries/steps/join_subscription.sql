SELECT * FROM pending_activity JOIN subscriptions USING (line_id, bill_sys_geo_id)
