"""Set-based building blocks: filters, newest-per-key rules, routing, rescreens, sweeps."""
