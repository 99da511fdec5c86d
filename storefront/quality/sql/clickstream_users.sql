SELECT user_id FROM click_events GROUP BY ALL
