"""Jobs and reports composed from the operators: each takes DataFrames (or a
folder of delivered tables) and returns a DataFrame that Catalyst plans whole."""
