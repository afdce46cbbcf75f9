"""Analyses that supplement the KPI report: audience quality, test vs. control, and business baselines."""
