"""DataFrame-to-DataFrame jobs, one module per subject area."""
