SELECT label AS agency_name, count FROM daily_rankings WHERE report = 'top_agencies' AND days_ago = 0
