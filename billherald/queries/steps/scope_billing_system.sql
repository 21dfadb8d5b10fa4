SELECT * FROM subscriptions WHERE bill_sys_geo_id = 2
