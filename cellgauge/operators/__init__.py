"""DataFrame transformations that build a KPI report from templates, audiences and fact tables."""
