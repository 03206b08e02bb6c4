"""The model graph, one job per query, reports, questions, the dashboard and the full rebuild."""
