"""Campaign targeting models. All features are computed from data before the start of each window."""
