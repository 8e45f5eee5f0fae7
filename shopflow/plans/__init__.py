"""Jobs: each function takes a session and the folder holding the shop's tables and returns the
job's result as a DataFrame. Jobs that must write (sinks, catalog versions, CSV exports) write
under a fresh folder inside the session's checkpoint folder and return what they read back."""
