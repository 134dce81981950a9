"""Change data capture for upserts: change counts, a change feed, version history and cursor gap analysis."""
