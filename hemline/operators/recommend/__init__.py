"""Product recommendations: collaborative and content-based filtering, and profit re-ranking."""
