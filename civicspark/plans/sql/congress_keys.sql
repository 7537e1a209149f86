-- congress rows with the key rebuilt as meeting number, a dot and session number
SELECT CAST(meeting_id AS VARCHAR) || '.' || CAST(session_id AS VARCHAR) AS congress_id,
       meeting_id, session_id, start_at, end_at
FROM congress
