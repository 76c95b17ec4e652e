"""Jobs over a landing zone: each takes a session and the directory holding the landing tables
and returns the job's result as a DataFrame."""
