"""Jobs built from the operators: command dispatch, sweeps and monitoring."""
