"""Jobs: each takes a session and the folder holding the tables, reads what it
needs and returns the result as a DataFrame."""
