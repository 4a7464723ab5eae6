-- uses: latest_sessions
FROM latest_sessions
