SELECT enhanced_session_id, session_start, purchased
FROM session_summary
WHERE session_start >= '2024-10-01'
