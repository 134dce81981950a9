SELECT label AS complaint_type, count FROM daily_rankings WHERE report = 'top_complaints' AND days_ago = 0
