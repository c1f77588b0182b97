"""Entity resolution: match rows with different keys to the same company, person or product."""
