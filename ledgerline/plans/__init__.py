"""Jobs: each builds a result from the project's tables in a folder."""
