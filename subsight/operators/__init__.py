"""DataFrame operators: each takes the raw ``Tables`` (and parameters) and
returns a DataFrame plan. Reports are compositions of these."""
