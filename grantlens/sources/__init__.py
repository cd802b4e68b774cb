"""Input sources: snapshot files, a relational database and the crawl feed."""
