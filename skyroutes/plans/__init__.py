"""Jobs: each takes (spark, folder of survey tables) and returns a DataFrame."""
