"""Generic DataFrame operators: profiles, checks, surrogate keys, top-k, layouts."""
