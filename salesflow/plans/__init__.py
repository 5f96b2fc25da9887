"""Jobs and reports: operators wired to their inputs and outputs."""
