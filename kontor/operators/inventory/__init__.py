"""Stock optimization: demand, lead times, stock position, order policy, reports."""
