SELECT * FROM visitor_timelines WHERE enhanced_session_id IS NOT NULL
