"""DataFrame operators over the travel tables.  Every operator takes and
returns DataFrames and answers for all users at once."""
