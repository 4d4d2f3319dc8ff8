SELECT * FROM ad_events
