"""Session setup, shared scratch space and other runtime utilities used across jobs."""
