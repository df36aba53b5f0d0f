-- uses: feed_hours
SELECT * EXCLUDE (feed, fetched_at) FROM feed_hours WHERE feed = 'archive'
